"""Load CSV files that nobody has declared: columns and their types come from the files themselves."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.warehouse import default_warehouse
from tillroll.sources.csv_folders import list_csv_files, read_csv_records
from tillroll.sources.landing import MISSING_TOKENS, infer_types, named_fields, present
from tillroll.sources.tables import read_current, remove_own, write_version

REPORT = "table_name string, column_name string, column_type string, n_rows bigint, n_null bigint, n_distinct bigint"


def typed_table(records: DataFrame, names: Sequence[str], missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The columns ``names`` of CSV records, each in the type that all its values have.

    Missing-value tokens become NULL. Types are those of
    :func:`tillroll.sources.landing.infer_types`; text stays as it is.
    """
    # Headers can hold dots and quotes, so columns go by number until the end.
    columns = [f"c{i}" for i in range(len(names))]
    text = records.select(*(c.alias(column) for c, column in zip(
        named_fields(dict(zip(names, columns, strict=True))), columns, strict=True)))
    kinds = {r.column_name: r.inferred_type for r in infer_types(text, columns, missing).collect()}
    typed = [present(F.col(c), missing).cast(kinds.get(c, "double")).alias(c) for c in columns]
    return text.select(*typed).toDF(*names)


def _column_counts(table: DataFrame, table_name: str) -> DataFrame:
    """Type, rows, NULLs and different values of each column, by counting each value of each column once."""
    numbered = table.toDF(*(str(i) for i in range(len(table.columns))))
    # Zero is one number, with or without a sign.
    text = {c: (F.col(c) + 0.0 if kind == "double" else F.col(c)).cast("string") for c, kind in numbered.dtypes}
    pairs = numbered.select(F.inline(F.array(*(
        F.struct(F.lit(int(c)).alias("at"), value.alias("value")) for c, value in text.items()))))
    counts = pairs.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("at").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"))
    columns = table.sparkSession.createDataFrame(
        [(i, name, kind) for i, (name, kind) in enumerate(table.dtypes)], "at int, column_name string, column_type string")
    none = F.lit(0).cast("bigint")
    return columns.join(counts, "at", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "column_type",
        *(F.coalesce(c, none).alias(c) for c in ("n_rows", "n_null", "n_distinct")))


def load_undeclared_csv(spark: SparkSession, folder: str, warehouse: str | None = None,
                        missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Load the CSV files below ``folder`` into one typed table per folder of files.

    The files that lie in one folder form the table of its name, with every
    column that any of them has; columns are bound by their headers, and
    unnamed ones are left out. All records are kept. Tables are written to
    ``<warehouse>/<table>`` as new versions. Files that can't be read are listed
    in ``<warehouse>/_quarantine/unreadable_files``, and the others are loaded.

    Returns a row per table and column: column_type, n_rows, n_null and
    n_distinct (different values of that type).
    """
    warehouse = warehouse or default_warehouse(spark, folder, "undeclared_csv")
    records, lines = read_csv_records(spark, folder, f"{warehouse}/_staging")
    table = F.coalesce(F.try_element_at(F.split("file_name", "/"), F.lit(-2)), F.lit("files"))
    path = write_version(records.withColumn("table_name", table), f"{warehouse}/_staging/records", ["table_name"])
    remove_own(spark, lines)
    records = spark.read.schema(records.withColumn("table_name", table).schema).parquet(path)

    seen = records.select("file_name").distinct()
    write_version(list_csv_files(spark, folder).select("file_name").join(seen, "file_name", "left_anti"),
                  f"{warehouse}/_quarantine/unreadable_files")
    headers = records.where("record_number is null").select("table_name", F.posexplode("names").alias("at", "name"))
    # As many names as the tables have columns.
    found = headers.where("name is not null").groupBy("table_name", "name").agg(F.min("at").alias("at")).groupBy(
        "table_name").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda x: x["name"]).alias("names"))
    reports = []
    for name, names in sorted(found.collect()):
        own = records.where((F.col("table_name") == name) & F.col("record_number").isNotNull())
        write_version(typed_table(own, names, missing), f"{warehouse}/{name}")
        reports.append(_column_counts(read_current(spark, f"{warehouse}/{name}"), name))
    remove_own(spark, path)
    return reduce(DataFrame.union, reports, spark.createDataFrame([], REPORT))
