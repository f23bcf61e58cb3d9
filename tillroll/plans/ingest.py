"""Inbound customer files: encodings, decoding, type inference and ingestion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import parse_mdy
from tillroll.operators.constraints import first_failure
from tillroll.plans.warehouse import STORED_SCHEMAS, default_warehouse, stored_columns
from tillroll.sources.feeds import ARRIVAL_ORDER, read_feed
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.landing import (
    CUSTOMER_HEADER, decode_csv_files, detect_encoding, infer_types,
)
from tillroll.sources.tables import read_current, remove_own, write_version

LANDING = "landing_files"


def file_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Encoding and size in bytes of every inbound file."""
    files = read_feed(spark, root, LANDING)
    return files.select("file_name", detect_encoding(F.col("content")).alias("encoding"),
                        F.octet_length("content").cast("bigint").alias("n_bytes"))


def landing_records(spark: SparkSession, root: str) -> DataFrame:
    """Every data record of every inbound file, bound by header name."""
    return decode_csv_files(read_feed(spark, root, LANDING))


def landing_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type and NULL count of each decoded inbound column."""
    headers = {column: header for header, column in CUSTOMER_HEADER.items()}
    return infer_types(landing_records(spark, root).withColumnsRenamed(headers), list(CUSTOMER_HEADER))


def record_rules():
    limits = {"gender": 10, "state_code": 5, "zip_code": 10}
    long_text = reduce(lambda a, b: a | b, [F.length(c) > 255 for c in
                                            ("name", "city", "state", "country", "continent")])
    return [
        ("bad_customer_key", F.col("customer_key").isNull()
         | F.col("customer_key").try_cast("bigint").isNull()
         | ~F.col("customer_key").rlike(r"^[+-]?[0-9]+\z")),
        *[(f"{c}_length", F.length(c) > n) for c, n in limits.items()],
        ("text_length", long_text),
    ]


def ingest_landing_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Decode the inbound customer files, validate their records and upsert
    the accepted ones into the stored customers; report per file.

    Order of application: current shopper rows first, then files by
    received_at, file_name and record number; the last row per customer key
    wins. Files listed in the ingestion log are not applied again, so a
    rerun changes nothing. Rejected records are quarantined with file name,
    record number and reason.
    """
    warehouse = warehouse or default_warehouse(spark, root, "ingest")
    files = read_feed(spark, root, LANDING)
    records = decode_csv_files(files).join(files.select("file_name", "received_at"), "file_name")
    # Decoded once; rejects, accepted rows and the report all come from what is written here.
    checked = records.withColumn("reason", first_failure(record_rules()))
    checked_path = write_version(checked, f"{warehouse}/_staging/landing_records")
    checked = spark.read.schema(checked.schema).parquet(checked_path)

    log = read_current(spark, f"{warehouse}/ingested_files")
    fresh = checked if log is None else checked.join(log.select("file_name"), "file_name", "left_anti")
    quarantine = f"{warehouse}/_quarantine/landing_records"
    rejected = fresh.where(F.col("reason").isNotNull()).select("file_name", "record_number", "customer_key", "reason")
    earlier = read_current(spark, quarantine)
    write_version(rejected if earlier is None else earlier.unionByName(rejected), quarantine)

    columns = stored_columns("customers")
    accepted = fresh.where(F.col("reason").isNull()).select(
        F.col("customer_key").cast("bigint").alias("customer_key"),
        *[F.col(c) for c in columns[1:-1]], parse_mdy("birthday").alias("birthday"),
        F.lit(1).alias("source_rank"), F.col("received_at").alias("exported_at"),
        F.col("file_name").alias("src_file"), F.col("record_number").alias("src_row"))
    customers = _customers(spark, warehouse)
    if not customers.parts():
        shoppers = read_feed(spark, root, "shoppers").withColumn("birthday", parse_mdy("birthday"))
        accepted = accepted.unionByName(shoppers.select(*columns, F.lit(0).alias("source_rank"), *ARRIVAL_ORDER))
    customers.apply(accepted)
    applied = fresh.select("file_name").distinct()
    write_version(applied if log is None else log.select("file_name").unionByName(applied).distinct(),
                  f"{warehouse}/ingested_files")

    counts = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count("reason").alias("rows_rejected"))
    report = (file_encodings(spark, root).select("file_name", "encoding").join(counts, "file_name", "left")
              .select("file_name", "encoding", F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                      F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"))
              .withColumn("rows_accepted", F.col("rows_read") - F.col("rows_rejected")))
    write_version(report, f"{warehouse}/ingestion_report")
    remove_own(spark, checked_path)
    return read_current(spark, f"{warehouse}/ingestion_report")


def _customers(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Stored customers; a row of an inbound file (source_rank 1) counts before those of the shoppers feed (0)."""
    schema = (STORED_SCHEMAS["customers"]
              + ", source_rank int, exported_at timestamp, src_file string, src_row bigint")
    return KeyedTable(spark, f"{warehouse}/customers", schema, ["customer_key"], ["source_rank", *ARRIVAL_ORDER])


def stored_customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Customers as stored by :func:`ingest_landing_files`."""
    return _customers(spark, warehouse).read().select(*stored_columns("customers"))
