"""Current star-schema tables derived from the raw feeds.

Each accessor deduplicates a feed to its current rows (last row per key in
arrival order) and carries only the columns the caller asks for, so every
Parquet scan stays pruned. No join strategy is forced: the product and store
dimensions are small and Spark broadcasts them from their real sizes, while
customers may be large, so customer-level reports aggregate lines per
customer first and join the already-collapsed result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import money_lenient, parse_mdy
from tillroll.operators.current import latest_per_key
from tillroll.operators.joins import join_on_skewed_key
from tillroll.sources.feeds import FEED_KEYS, read_feed

# Columns derived on the fly from raw text, and the raw column each needs.
_DERIVED = {
    "order_lines": {"order_date": ("order_date", parse_mdy),
                    "delivery_date": ("delivery_date", parse_mdy)},
    "shoppers": {"birthday": ("birthday", parse_mdy)},
    "product_catalog": {"price": ("unit_price_usd", money_lenient), "cost": ("unit_cost_usd", money_lenient)},
    "outlets": {"open_date": ("open_date", parse_mdy)},
}


class Star:
    """Accessors for the current order lines, customers, products and stores
    of one feed folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @staticmethod
    def of(spark: SparkSession, source: str | Star) -> Star:
        """The current tables of a feed folder, or those given."""
        return source if isinstance(source, Star) else Star(spark, source)

    def current(self, table: str, columns: Sequence[str], parse: bool = True) -> DataFrame:
        keys = list(FEED_KEYS[table])
        derived = _DERIVED.get(table, {}) if parse else {}
        raw = []
        for c in columns:
            src = derived[c][0] if c in derived else c
            if src not in keys and src not in raw:
                raw.append(src)
        cur = latest_per_key(read_feed(self.spark, self.root, table), keys, raw)
        out = []
        for c in columns:
            if c in derived:
                src, fn = derived[c]
                out.append(fn(F.col(src)).alias(c))
            else:
                out.append(F.col(c))
        # Keep the keys first so joins and groupings read naturally.
        out_names = [c for c in columns]
        key_first = [F.col(k) for k in keys if k not in out_names]
        return cur.select(*key_first, *out)

    def lines(self, columns: Sequence[str]) -> DataFrame:
        return self.current("order_lines", columns)

    def customers(self, columns: Sequence[str]) -> DataFrame:
        return self.current("shoppers", columns)

    def products(self, columns: Sequence[str]) -> DataFrame:
        return self.current("product_catalog", columns)

    def stores(self, columns: Sequence[str]) -> DataFrame:
        return self.current("outlets", columns)

    def priced_lines(self, line_columns: Sequence[str], product_columns: Sequence[str] = (),
                     how: str = "inner") -> DataFrame:
        """Current lines with the current product's price and ``value``.

        ``value`` = quantity x price as decimal(21,2), NULL if either is NULL.
        ``how='left'`` keeps lines whose product is unknown (NULL price).
        """
        line_cols = list(dict.fromkeys(["product_key", "quantity", *line_columns]))
        prod_cols = list(dict.fromkeys(["price", *product_columns]))
        lines = self.lines([c for c in line_cols if c not in ("order_number", "line_item")])
        products = self.products(prod_cols)
        joined = join_on_skewed_key(lines, products, "product_key", how)
        return joined.withColumn("value", F.col("quantity") * F.col("price"))


def value_sum(c: str = "value") -> F.Column:
    """Sum of line values as decimal(38,2); NULL when every value is NULL."""
    return F.sum(c).cast("decimal(38,2)")
