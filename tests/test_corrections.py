"""Jobs on small feeds made up for these tests, with answers worked out by hand."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os

from pyspark.sql import functions as F
from tillroll.operators.joins import join_on_skewed_key
from tillroll.plans import extract, ingest, marketing, reports, stored_reports, warehouse
from tillroll.sources.feeds import FEED_COLUMNS
from tillroll.sources.tables import read_current
from tillroll.streaming.order_lines import category_revenue


def months(spark, units):
    rows = [("tv", dt.date(2020 + i // 12, i % 12 + 1, 1), n) for i, n in enumerate(units)]
    return spark.createDataFrame(rows, "category string, m date, units bigint")


def test_a_steady_rise_goes_on(spark):
    out = marketing.forecast_months(months(spark, range(10, 250, 10)), 3).orderBy("months_ahead").collect()
    assert [round(r.forecast_units) for r in out] == [250, 260, 270]
    assert [r.month for r in out] == ["2022-01", "2022-02", "2022-03"]


def test_a_season_repeats(spark):
    year = [10, 20, 30, 40, 50, 60, 60, 50, 40, 30, 20, 10]
    out = marketing.forecast_months(months(spark, year * 4), 12).orderBy("months_ahead").collect()
    assert all(abs(r.forecast_units - n) <= 1 for r, n in zip(out, year, strict=True))


def test_a_single_month_goes_on(spark):
    assert [r.forecast_units for r in marketing.forecast_months(months(spark, [7]), 2).collect()] == [7, 7]


def test_damaged_data_is_not_loaded(spark, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    for path in (good, bad):
        spark.range(5000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(path)
    name = next(x for x in os.listdir(bad) if x.endswith(".parquet"))
    os.remove(f"{bad}/.{name}.crc")
    with open(f"{bad}/{name}", "r+b") as file:  # the footer stays whole
        file.seek(200)
        file.write(b"\0" * 50_000)
    got = {r.feed_name: (r.status, r.row_count) for r in
           extract.load_status(spark, "", {"a": good, "b": bad, "c": "/nowhere"}).collect()}
    assert got == {"a": ("loaded", 5000), "b": ("failed", None), "c": ("failed", None)}


def test_a_price_correction_reaches_old_lines(spark):
    units = spark.createDataFrame([(1, 4, 2, 2), (2, 0, 0, 1)],
                                  "product_key bigint, units bigint, n_values bigint, n_lines bigint")
    products = spark.createDataFrame([(1, "tv", 15), (2, "pc", 9)], "product_key bigint, category string, price int")
    products = products.withColumn("price", F.col("price").cast("decimal(10,2)"))
    assert dict(category_revenue(units, products).collect()) == {"tv": 60, "pc": None}


HEADER = "CustomerKey,Gender,Name,City,State,State Code,Zip Code,Country,Continent,Birthday".split(",")


def landing(spark, folder, files):
    """Inbound files with made-up customers, one of them broken on purpose."""
    rows = []
    for name, records in files.items():
        text = io.StringIO()
        csv.writer(text).writerows([HEADER, *records])
        rows.append((name, dt.datetime(2024, 1, 1), bytearray(text.getvalue().encode())))
    spark.createDataFrame(rows, "file_name string, received_at timestamp, content binary").write.parquet(
        f"{folder}/landing_files.parquet")
    spark.createDataFrame([], "customer_key bigint, gender string, name string, city string, state string, "
                              "state_code string, zip_code string, country string, continent string, birthday string, "
                              "exported_at timestamp, src_file string, src_row bigint").write.parquet(
        f"{folder}/shoppers.parquet")


def test_landing_files_are_read_as_csv_and_rejects_stay(spark, tmp_path):
    records = [["7", "Female", 'A "B", C', "Oslo\nWest", "", "", "0150", "Norway", "Europe", "1/2/1990"],
               ["x7", "Male", "D", "Rome", "", "NA", "1", "Italy", "Europe", ""]]
    feeds, store = str(tmp_path / "feeds"), str(tmp_path / "store")
    landing(spark, feeds, {"a.csv": records})
    decoded = ingest.landing_records(spark, feeds).orderBy("record_number").collect()
    assert [[r[c] or "" for c in ingest.CUSTOMER_HEADER.values()] for r in decoded] == records
    types = {r.column_name: r.inferred_type for r in ingest.landing_column_types(spark, feeds).collect()}
    assert set(types) == set(HEADER) and types["Zip Code"] == "bigint" and types["CustomerKey"] == "string"
    for _ in range(2):
        report = ingest.ingest_landing_files(spark, feeds, store).collect()
        assert [(r.rows_read, r.rows_rejected, r.rows_accepted) for r in report] == [(2, 1, 1)]
        kept = read_current(spark, f"{store}/_quarantine/landing_records").collect()
        assert [(r.record_number, r.reason) for r in kept] == [(2, "bad_customer_key")]


def test_replaced_feeds_start_with_an_empty_store(spark, tmp_path):
    def stores(keys):
        rows = [(k, "France", "Paris", 10, "1/1/2020", dt.datetime(2024, 1, 1), "f", i) for i, k in enumerate(keys)]
        spark.createDataFrame(rows, "store_key bigint, country string, state string, square_meters int, open_date string, "
                                    "exported_at timestamp, src_file string, src_row bigint").write.mode(
            "overwrite").parquet(f"{tmp_path}/outlets.parquet")
        return {r.store_key for r in warehouse.upsert_stores(spark, str(tmp_path)).collect()}

    assert stores([1, 2]) == {1, 2}
    assert stores([3]) == {3}


def test_a_hot_key_is_split(spark):
    """With broadcasts off and low limits, the rows of one key go to several tasks."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        rows = spark.range(200_000, numPartitions=8).select(
            F.when(F.col("id") % 10 < 7, 1).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256))
        dimension = spark.range(1000).groupBy(F.col("id").alias("k")).agg(F.count("*").alias("n"))
        joined = join_on_skewed_key(rows, dimension, "k")
        assert len(joined.collect()) == 140_000 + sum(1 for i in range(1000) if i % 10 >= 7)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_feeds(spark, folder, **feeds):
    """Small made-up feeds; each row gets its place in one export file."""
    for name, columns in FEED_COLUMNS.items():
        rows = [(*r, dt.datetime(2024, 1, 1, 0, 0, i), "f", i) for i, r in enumerate(feeds.get(name, []))]
        spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in columns)).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")


def test_reports_of_feeds_and_of_stored_tables(spark, tmp_path):
    feeds, store = str(tmp_path / "feeds"), str(tmp_path / "store")
    person = lambda key, gender, city, born: (key, gender, "N", city, None, None, None, "Norway", "Europe", born)
    item = lambda key, name, price, kind: (key, name, "B", "red", "$1.00 ", price, 1, "S", 1, kind)
    line = lambda order, n, day, who, what, units, money="USD": (order, n, day, None, who, 0, what, units, money)
    write_feeds(
        spark, feeds,
        shoppers=[person(1, "Female", "Oslo", "1/1/2000"), person(2, "Male", None, None)],
        product_catalog=[item(1, "tv", "$9.00 ", "video"), item(1, "tv", "$10.00 ", "video"), item(2, "pc", "5", None),
                         item(3, "tv", "$20.00", "video")],
        order_lines=[line(1, 1, "1/5/2023", 1, 1, 2), line(1, 2, "1/5/2023", 1, 2, 1), line(1, 1, "1/5/2023", 1, 1, 3),
                     line(2, 1, "2/1/2023", 2, 3, 1), line(2, 1, "2/1/2023", 2, 3, 7, "DOLLARS"), line(3, 1, "x", 1, 2, None)])
    # The feeds' last row counts; the store keeps the last row that it accepted.
    assert {r.category: r.total_revenue for r in reports.revenue_by_category(spark, feeds).collect()} == {
        "video": 170, None: 5}
    warehouse.load_warehouse(spark, feeds, store)
    got = {}
    for r in stored_reports.stored_reports(spark, store).collect():
        got.setdefault(r.report, {})[r.label] = float(r.value)
        assert (r.average_value is not None) == (r.report == "rpt_revenue_by_gender")
    assert set(got) == set(stored_reports.STANDARD_REPORTS)
    assert got["rpt_revenue_by_category"] == {"video": 50, None: 5}
    assert got["rpt_top_products"] == {"tv": 4, "pc": 1}
    assert got["rpt_revenue_by_gender"] == {"Female": 35, "Male": 20}
    assert got["rpt_top_cities"] == {"Oslo": 35, None: 20}
    assert got["rpt_orders_by_month"] == {"2023-01": 2, "2023-02": 1, None: 1}
    assert got["rpt_total_customers"] == {None: 2} and got["rpt_customers_by_age"] == {"25": 1, None: 1}
