"""Loads, streams and extracts move each row no more often than they must. The rows are made up for these tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tillroll.plans import extract, sql_access, warehouse
from tillroll.sources.feeds import FEED_COLUMNS
from tillroll.streaming.order_lines import MONTHS_STATE, SalesStreamApplier, current_state

STAMP = (datetime.datetime(2024, 1, 1), "f")


def feed(spark, table, rows=()):
    return spark.createDataFrame(list(rows), ", ".join(f"{c} {t}" for c, t in FEED_COLUMNS[table]))


def feeds(spark, folder):
    people = [(k, "Female", *[None] * 8, *STAMP, k) for k in (1, 2)]
    for table in FEED_COLUMNS:
        feed(spark, table, people if table == "shoppers" else ()).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def order_lines(spark, n, day, first=1):
    return feed(spark, "order_lines", [(i, 1, day, None, 1, 1, 1, 2, "USD", *STAMP, first + i) for i in range(n)])


def test_a_stream_works_through_a_batch_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(quantity):
        seen.add(1)
        return quantity

    apply = SalesStreamApplier(str(tmp_path / "state"), months=True, products=True)
    apply(order_lines(spark, 10, "1/5/2020").withColumn("quantity", counted("quantity")), 0)
    assert seen.value == 10
    apply(order_lines(spark, 4, "2/5/2020", first=100), 1)
    apply(order_lines(spark, 10, "1/5/2020"), 2)  # sent again
    state = current_state(spark, f"{tmp_path}/state/lines_by_month", MONTHS_STATE)
    assert dict(state.collect()) == {"2020-01": 6, "2020-02": 4}


def test_lines_are_not_shuffled_to_check_references(spark, tmp_path):
    store, staged = str(tmp_path / "store"), []
    warehouse.ensure_tables(spark, store)
    known = {"customers": spark.range(3).toDF("customer_key"), "products": spark.range(3).toDF("product_key")}
    lines = spark.createDataFrame([(1, 1, None), (7, 1, None), (None, 8, None), (7, 8, "null_key")],
                                  "customer_key bigint, product_key bigint, reason string")
    checked = warehouse._check_references(spark, store, lines, known, staged)
    assert "hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.reason or "" for r in checked.collect()) == ["", "null_key", "unknown_customer", "unknown_product"]


def test_a_script_reads_tables_that_a_second_load_has_merged(spark, tmp_path):
    root = feeds(spark, tmp_path / "feeds")
    for _ in range(2):
        rows = sql_access.run_sql_script(spark, root, "SELECT count(*) FROM Customers").collect()
        assert [r.row_values for r in rows] == [["2"]]
    store = warehouse.default_warehouse(spark, root, "load")
    assert len(warehouse.keyed_table(spark, store, "customers").parts()) == 1


def test_product_texts_are_joined_last(spark, tmp_path):
    plan = extract.build_extract(spark, feeds(spark, tmp_path / "feeds"))._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert [next(k for k in ("product_key", "customer_key", "store_key") if k in line) for line in joins] == [
        "product_key", "customer_key", "store_key"]
