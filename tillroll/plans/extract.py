"""Reporting extract and feed load status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on_skewed_key
from tillroll.plans import declarative_sql as R
from tillroll.plans.star import Star
from tillroll.plans.warehouse import default_warehouse
from tillroll.sources.feeds import feed_path
from tillroll.sources.tables import read_current, write_version

# Feed names as the original loader knows them, in load order, and the
# table each is read from by default.
DEFAULT_FEEDS = (("Sales", "order_lines"), ("Customers", "shoppers"), ("Products", "product_catalog"),
                 ("Exchange_Rates", "fx_rates"), ("Data_Dictionary", "field_docs"), ("Stores", "outlets"))


def load_status(spark: SparkSession, root: str, locations: dict[str, str] | None = None) -> DataFrame:
    """Per named feed: 'loaded' with its row count when the table can be read
    completely, else 'failed' with a NULL count; one failure does not stop
    the others. Every value is read: row counts alone would come from the file
    footers, and miss damaged data."""
    if locations is None:
        locations = {name: feed_path(root, table) for name, table in DEFAULT_FEEDS}
    rows = []
    for name, path in locations.items():
        try:
            table = spark.read.parquet(path)
            read = table.agg(F.count(F.lit(1)), F.max(F.xxhash64(*table.columns))).first()
            rows.append((name, "loaded", read[0]))
        except Exception:  # any read failure marks just this feed as failed
            rows.append((name, "failed", None))
    return spark.createDataFrame(rows, "feed_name string, status string, row_count bigint")


LOAD_STATUS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS feed_name, 'loaded' AS status, count(*) AS row_count FROM {table}"
    for name, table in DEFAULT_FEEDS)

EXTRACT_COLUMNS = (
    "order_number", "line_item", "order_date", "order_year", "customer_key", "store_key", "product_key",
    "quantity", "currency_code", "gender", "city", "state", "country", "continent", "product_name",
    "brand", "category", "subcategory", "price", "value", "store_country", "store_state")


def build_extract(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per current order line with customer, product and store
    attributes left-joined from their current rows (no line is lost)."""
    star = Star(spark, root)
    lines = star.lines(["order_date", "customer_key", "store_key", "product_key", "quantity", "currency_code"])
    products = star.products(["price", "product_name", "brand", "category", "subcategory"])
    customers = star.customers(["gender", "city", "state", "country", "continent"])
    stores = star.stores(["country", "state"]).select(
        "store_key", F.col("country").alias("store_country"), F.col("state").alias("store_state"))
    # Each join may shuffle what the earlier ones have added, so the longest texts come last.
    wide = lines
    for dimension, key in ((stores, "store_key"), (customers, "customer_key"), (products, "product_key")):
        wide = join_on_skewed_key(wide, dimension, key, "left")
    wide = wide.withColumn("order_year", F.year("order_date")).withColumn("value", F.col("quantity") * F.col("price"))
    return wide.select(*EXTRACT_COLUMNS)


def reporting_extract(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the extract as Parquet partitioned by order year, as a new
    version that replaces the previous one only once complete; return it."""
    target = target or f"{default_warehouse(spark, root, 'extract')}/sales_extract"
    write_version(build_extract(spark, root), target, partition_by=["order_year"])
    return read_current(spark, target).select(*EXTRACT_COLUMNS)


REPORTING_EXTRACT_SQL = R.CURRENT_TABLES + f"""
SELECT l.order_number, l.line_item, {R.mdy('l.order_date')} AS order_date,
       CAST(year({R.mdy('l.order_date')}) AS INTEGER) AS order_year, l.customer_key, l.store_key, l.product_key,
       l.quantity, l.currency_code, c.gender, c.city, c.state, c.country, c.continent, p.product_name, p.brand,
       p.category, p.subcategory, p.price, l.quantity * p.price AS value, s.country AS store_country,
       s.state AS store_state
FROM cur_lines l LEFT JOIN cur_products p ON l.product_key = p.product_key
LEFT JOIN cur_customers c ON l.customer_key = c.customer_key
LEFT JOIN cur_stores s ON l.store_key = s.store_key
"""
