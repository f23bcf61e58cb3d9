"""Loads, ingestion and streams: reruns, restarts and replays change nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tillroll.plans import ingest, reports, warehouse
from tillroll.plans.star import Star
from tillroll.streaming import order_lines as S


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_warehouse_rerun_gives_same_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = _rows(warehouse.load_warehouse(spark, root, wh))
    tables = {t: _rows(warehouse.stored_table(spark, wh, t)) for t in warehouse.STORED_TABLES}
    second = _rows(warehouse.load_warehouse(spark, root, wh))
    assert first == second
    for t in warehouse.STORED_TABLES:
        assert _rows(warehouse.stored_table(spark, wh, t)) == tables[t]
    report = {r[0]: r for r in first}
    assert [r[0] for r in sorted(first)] == sorted(warehouse.STORED_TABLES)
    # Stored keys are unique, and every sales line references stored parents.
    sales = warehouse.stored_table(spark, wh, "sales")
    assert sales.count() == sales.select("order_number", "line_item").distinct().count()
    assert report["sales"][3] == sales.count()
    customers = warehouse.stored_table(spark, wh, "customers")
    orphans = sales.where(F.col("customer_key").isNotNull()).join(customers, "customer_key", "left_anti")
    assert orphans.count() == 0


def test_ingest_is_not_applied_twice(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    wh = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    first = _rows(ingest.ingest_landing_files(spark, root, wh))
    stored = _rows(ingest.stored_customers(spark, wh))
    second = _rows(ingest.ingest_landing_files(spark, root, wh))
    assert first == second
    assert _rows(ingest.stored_customers(spark, wh)) == stored
    assert all(r[2] == r[3] + r[4] for r in first)


def _split_feed(spark, root, folder, parts):
    """Write the order-line feed as ``parts`` files, in arrival order."""
    feed = spark.read.parquet(f"{root}/order_lines.parquet")
    ordered = feed.withColumn("part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("exported_at", "src_file", "src_row")))
    paths = []
    for p in range(1, parts + 1):
        out = f"{folder}/written-{p:03d}"
        ordered.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(out)
        data = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        path = f"{folder}/part-{p:03d}.parquet"
        os.rename(f"{out}/{data}", path)
        paths.append(path)
    return paths


def test_stream_restart_and_replay(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    staged = _split_feed(spark, root, f"{work}/staged", 4)
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    state, checkpoint = f"{work}/state", f"{work}/checkpoint"
    applier = S.SalesStreamApplier(state, months=True, products=True)
    # First two deliveries, then a stop; the other two arrive before the restart.
    for path in staged[:2]:
        os.rename(path, f"{inbox}/{os.path.basename(path)}")
    S.run_sales_stream(spark, inbox, state, checkpoint, applier, max_files_per_trigger=1)
    for path in staged[2:]:
        os.rename(path, f"{inbox}/{os.path.basename(path)}")
    S.run_sales_stream(spark, inbox, state, checkpoint, applier, max_files_per_trigger=1)

    months = S.current_state(spark, f"{state}/lines_by_month", S.MONTHS_STATE)
    assert _rows(months) == _rows(reports.orders_by_month(spark, root))
    units = S.current_state(spark, f"{state}/units_by_product", S.PRODUCTS_STATE)
    cats = S.category_revenue(units, Star(spark, root).products(["category", "price"]))
    got = {r.category: r.total_revenue for r in cats.collect() if r.total_revenue is not None}
    want = {r.category: r.total_revenue for r in reports.revenue_by_category(spark, root).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}

    # Replaying an epoch that is already committed changes nothing.
    before = _rows(S.current_state(spark, f"{state}/lines_by_month", S.MONTHS_STATE))
    replay = spark.read.parquet(f"{inbox}/part-002.parquet")
    applier(replay, 1)
    assert _rows(S.current_state(spark, f"{state}/lines_by_month", S.MONTHS_STATE)) == before


def test_batches_applied_in_order_equal_one_merge(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = warehouse.classify(spark, root, "sales").withColumn("batch", F.year("exported_at"))
    stepwise = tempfile.mkdtemp(prefix="batches-", dir="/tmp")
    got = _rows(warehouse.apply_batches(spark, rows, "sales", stepwise, "batch"))
    once = _rows(warehouse.upsert_order_lines(spark, root, tempfile.mkdtemp(prefix="once-", dir="/tmp")))
    assert got == once
    # Re-applying the last batch changes nothing.
    last = rows.where(F.col("batch") == rows.agg(F.max("batch")).first()[0])
    again = _rows(warehouse.apply_batches(spark, last, "sales", stepwise, "batch"))
    assert again == got
