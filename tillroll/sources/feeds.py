"""The six raw feed tables and their keys.

Every feed row carries provenance: ``exported_at`` (when the source system
wrote it), ``src_file`` (the export file) and ``src_row`` (its 1-based row in
that file). Together they give the arrival order; a later row for the same key
is a correction, and a re-sent file repeats rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARRIVAL_ORDER = ("exported_at", "src_file", "src_row")
COPY_IDENTITY = ("src_file", "src_row")

# Feed table -> key columns, in the order the feeds are conventionally listed.
FEED_KEYS = {
    "order_lines": ("order_number", "line_item"),
    "shoppers": ("customer_key",),
    "product_catalog": ("product_key",),
    "outlets": ("store_key",),
    "fx_rates": ("rate_date", "currency"),
    "field_docs": ("table_name", "field_name"),
}
FEED_TABLES = tuple(FEED_KEYS)


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one feed table stored as Parquet under ``root``."""
    return spark.read.parquet(feed_path(root, name))


# Column layout of each feed as exported (name, Spark SQL type); the
# provenance columns close every feed.
_PROVENANCE = (("exported_at", "timestamp"), ("src_file", "string"), ("src_row", "bigint"))
FEED_COLUMNS = {
    "order_lines": (("order_number", "bigint"), ("line_item", "int"), ("order_date", "string"),
                    ("delivery_date", "string"), ("customer_key", "bigint"), ("store_key", "bigint"),
                    ("product_key", "bigint"), ("quantity", "int"), ("currency_code", "string"))
    + _PROVENANCE,
    "shoppers": (("customer_key", "bigint"), ("gender", "string"), ("name", "string"), ("city", "string"),
                 ("state", "string"), ("state_code", "string"), ("zip_code", "string"),
                 ("country", "string"), ("continent", "string"), ("birthday", "string")) + _PROVENANCE,
    "product_catalog": (("product_key", "bigint"), ("product_name", "string"), ("brand", "string"),
                        ("color", "string"), ("unit_cost_usd", "string"), ("unit_price_usd", "string"),
                        ("subcategory_key", "bigint"), ("subcategory", "string"),
                        ("category_key", "bigint"), ("category", "string")) + _PROVENANCE,
    "outlets": (("store_key", "bigint"), ("country", "string"), ("state", "string"),
                ("square_meters", "int"), ("open_date", "string")) + _PROVENANCE,
    "fx_rates": (("rate_date", "string"), ("currency", "string"), ("exchange", "double")) + _PROVENANCE,
    "field_docs": (("table_name", "string"), ("field_name", "string"), ("description", "string"))
    + _PROVENANCE,
}
