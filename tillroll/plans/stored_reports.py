"""The standard sales reports, answered from the stored tables that a load wrote."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import reports as R
from tillroll.plans.star import Star
from tillroll.plans.warehouse import FEED_OF, compact_tables, default_warehouse, load_warehouse, stored_table
from tillroll.sources.feeds import FEED_KEYS

_STORED_NAMES = {"price": "unit_price_usd", "cost": "unit_cost_usd"}
_TABLE_OF = {feed: table for table, feed in FEED_OF.items()}

# Report name -> (report, its label column, its value column, its mean column).
STANDARD_REPORTS = {
    "rpt_top_products": (R.top_products, "product_name", "total_quantity_sold", None),
    "rpt_revenue_by_category": (R.revenue_by_category, "category", "total_revenue", None),
    "rpt_top_cities": (R.top_cities, "city", "total_sales", None),
    "rpt_customers_by_age": (R.customers_by_age, "age", "customer_count", None),
    "rpt_top_products_female": (R.top_products_female, "product_name", "total_quantity", None),
    "rpt_top_products_male": (R.top_products_male, "product_name", "total_quantity", None),
    "rpt_total_customers": (R.total_customers, None, "total_customers", None),
    "rpt_revenue_by_country": (R.revenue_by_country, "country", "total_revenue", None),
    "rpt_orders_by_month": (R.orders_by_month, "order_month", "order_count", None),
    "rpt_avg_quantity_by_product": (R.avg_quantity_by_product, "product_name", "average_quantity_sold", None),
    "rpt_revenue_by_gender": (R.revenue_by_gender, "gender", "total_revenue", "average_order_value"),
}


class StoredStar(Star):
    """The stored tables of a warehouse: one typed row per key, so nothing is deduplicated or parsed again."""

    def current(self, table: str, columns: Sequence[str], parse: bool = True) -> DataFrame:
        keys = [k for k in FEED_KEYS[table] if k not in columns]
        stored = stored_table(self.spark, self.root, _TABLE_OF[table])
        return stored.select(*keys, *(F.col(_STORED_NAMES.get(c, c)).alias(c) for c in columns))


def stored_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """All standard reports from the stored tables, as report, label, value and average_value."""
    star = StoredStar(spark, warehouse)

    def number(column: str | None) -> F.Column:
        return (F.col(column) if column else F.lit(None)).cast("decimal(38,6)")

    parts = [report(spark, star).select(
        F.lit(name).alias("report"), (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        number(value).alias("value"), number(mean).alias("average_value"))
        for name, (report, label, value, mean) in STANDARD_REPORTS.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def warehouse_reports(spark: SparkSession, feeds: str) -> DataFrame:
    """Load the feeds into their warehouse and report from what is stored there."""
    warehouse = default_warehouse(spark, feeds, "load")
    load_warehouse(spark, feeds, warehouse)
    # Many queries follow, so what loads have added is merged once and not in each of them.
    compact_tables(spark, warehouse)
    return stored_reports(spark, warehouse)
