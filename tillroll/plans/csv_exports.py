"""Load a folder of raw CSV exports into the stored star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import PLAIN_DECIMAL
from tillroll.plans.warehouse import FEED_OF, STORED_TABLES, classify_rows, default_warehouse, load_tables
from tillroll.sources.feeds import FEED_COLUMNS
from tillroll.sources.csv_folders import list_csv_files, read_csv_records
from tillroll.sources.landing import CUSTOMER_HEADER, named_fields
from tillroll.sources.tables import remove_own, write_version

# Header of each table's export files -> column of its feed.
EXPORT_HEADERS = {
    "sales": {"Order Number": "order_number", "Line Item": "line_item", "Order Date": "order_date",
              "Delivery Date": "delivery_date", "CustomerKey": "customer_key", "StoreKey": "store_key",
              "ProductKey": "product_key", "Quantity": "quantity", "Currency Code": "currency_code"},
    "customers": CUSTOMER_HEADER,
    "products": {"ProductKey": "product_key", "Product Name": "product_name", "Brand": "brand", "Color": "color",
                 "Unit Cost USD": "unit_cost_usd", "Unit Price USD": "unit_price_usd",
                 "SubcategoryKey": "subcategory_key", "Subcategory": "subcategory", "CategoryKey": "category_key",
                 "Category": "category"},
    "stores": {"StoreKey": "store_key", "Country": "country", "State": "state", "Square Meters": "square_meters",
               "Open Date": "open_date"},
    "exchange_rates": {"Date": "rate_date", "Currency": "currency", "Exchange": "exchange"},
    "data_dictionary": {"Table": "table_name", "Field": "field_name", "Description": "description"},
}
WHOLE_NUMBER = r"^-?[0-9]+\z"
# Text pattern of each numeric type of a feed, and the type that the number must fit.
NUMBER_TEXT = {"int": (WHOLE_NUMBER, "int"), "bigint": (WHOLE_NUMBER, "bigint"),
               "double": (PLAIN_DECIMAL, "decimal(10,4)")}


def export_table(names: Column) -> Column:
    """The stored table whose whole header a file has; NULL if none."""
    return F.coalesce(*[F.when(F.size(F.array_except(F.array(*map(F.lit, header)), names)) == 0, F.lit(table))
                        for table, header in EXPORT_HEADERS.items()])


def classify_records(records: DataFrame, table: str) -> DataFrame:
    """Records of one table's files as classified feed rows; ``bad_number`` marks text that isn't a number of
    its column's type."""
    types = dict(FEED_COLUMNS[FEED_OF[table]])
    rows = records.select(*named_fields(EXPORT_HEADERS[table]), "exported_at", F.col("file_name").alias("src_file"),
                          F.col("record_number").alias("src_row"))
    numbers = {}
    for column in EXPORT_HEADERS[table].values():
        if types[column] in NUMBER_TEXT:
            pattern, number = NUMBER_TEXT[types[column]]
            numbers[column] = F.when(F.col(column).rlike(pattern), F.col(column).try_cast(number))
    bad = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & n.isNull() for c, n in numbers.items()], F.lit(False))
    typed = rows.withColumn("bad_number", bad).withColumns(numbers)
    return classify_rows(typed, table, [("bad_number", F.col("bad_number"))])


def load_csv_exports(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Decode, clean, validate, quarantine and upsert the CSV exports below ``folder``.

    A file belongs to the table whose header it has, whatever the order of
    its columns. Records are applied by the file's modification time, its
    name and their number; otherwise they load as in
    :func:`tillroll.plans.warehouse.load_warehouse`. Rejected records go to
    ``<warehouse>/_quarantine/<table>`` with file name (``src_file``), record
    number (``src_row``) and reason. Files that can't be read, or have no
    known header, are reported in ``<warehouse>/_quarantine/export_files``,
    and the others are loaded.

    Returns one row per stored table: files, rows_read, rows_rejected,
    rows_stored.
    """
    warehouse = warehouse or default_warehouse(spark, folder, "csv_exports")
    # Files are decoded once; the tables and the report come from what is written here.
    parsed, lines = read_csv_records(spark, folder, f"{warehouse}/_staging")
    parsed = parsed.withColumn("export_table", export_table(F.col("names")))
    path = write_version(parsed, f"{warehouse}/_staging/export_records", partition_by=["export_table"])
    remove_own(spark, lines)
    records = spark.read.schema(parsed.schema).parquet(path)

    seen = records.select("file_name", "export_table").distinct()
    reason = F.when(F.col("export_table").isNull(), F.lit("no_known_header"))
    failed = (list_csv_files(spark, folder).select("file_name").join(seen.withColumn("read", F.lit(True)), "file_name", "left")
              .select("file_name", F.when(F.col("read").isNull(), F.lit("unreadable")).otherwise(reason).alias("reason")))
    write_version(failed.where(F.col("reason").isNotNull()), f"{warehouse}/_quarantine/export_files")

    def classified(table: str) -> DataFrame:
        own = records.where((F.col("export_table") == table) & F.col("record_number").isNotNull())
        return classify_records(own, table)

    report = load_tables(spark, warehouse, classified)
    counts = dict(seen.where(F.col("export_table").isNotNull()).groupBy("export_table").count().collect())
    remove_own(spark, path)
    n_files = F.create_map(*[F.lit(x) for table in STORED_TABLES for x in (table, counts.get(table, 0))])
    return report.select("table_name", n_files[F.col("table_name")].cast("bigint").alias("files"),
                         "rows_read", "rows_rejected", "rows_stored")
