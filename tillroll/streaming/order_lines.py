"""Order lines as a stream: keep the stored sales table and its totals current.

Each micro-batch is applied by ``foreachBatch`` to the stored sales table, to
which it adds only the rows it changes, and to small tables of totals
(per-month line counts, units per product) and a quarantine. All that a batch
writes is named by its epoch and only counts once committed, so:

* a batch replayed after a crash finds its committed versions and skips
  them, and recomputes the rest from the state before that epoch: nothing is
  lost and nothing is applied twice;
* the checkpoint in ``checkpointLocation`` records consumed offsets, so a
  stopped query resumes where it stopped.

Totals are maintained incrementally: for the keys of a batch, the lines they
replace are retracted and the new current lines added, so a corrected line
moves between months or categories and an exact copy changes nothing.
"""

from __future__ import annotations

import re


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import month_label
from tillroll.operators.constraints import first_failure
from tillroll.operators.current import latest_per_key
from tillroll.plans.star import Star
from tillroll.plans.warehouse import default_warehouse, keyed_table, stored_columns, stored_table
from tillroll.sources.feeds import ARRIVAL_ORDER, FEED_COLUMNS
from tillroll.sources.tables import _fs

KEYS = ["order_number", "line_item"]
STAMP = list(ARRIVAL_ORDER)
SALES_COLUMNS = stored_columns("sales")


def read_order_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the order-line feed at ``path`` (a Parquet file or a folder of them)."""
    schema = ", ".join(f"{c} {t}" for c, t in FEED_COLUMNS["order_lines"])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # The file source watches folders; a one-character class turns a
        # single file's path into a glob that it accepts.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


# ---------------------------------------------------------------------------
# Epoch-versioned state

def _epoch_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = re.match(r"epoch=(\d+)-", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(m.group(1)), status.getPath().toString()))
    return sorted(out)


def _state_before(spark: SparkSession, table_dir: str, epoch: int, schema: str) -> DataFrame:
    versions = [p for e, p in _epoch_versions(spark, table_dir) if e < epoch]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1])


def _committed(spark: SparkSession, table_dir: str, epoch: int) -> bool:
    return any(e == epoch for e, _ in _epoch_versions(spark, table_dir))


def _write_epoch(df: DataFrame, table_dir: str, epoch: int) -> None:
    import uuid
    df.write.mode("errorifexists").parquet(f"{table_dir}/epoch={epoch:012d}-{uuid.uuid4().hex[:8]}")


def current_state(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Latest committed version of a streaming state table."""
    return _state_before(spark, table_dir, 2 ** 62, schema)


MONTHS_STATE = "order_month string, order_count bigint"
PRODUCTS_STATE = "product_key bigint, units bigint, n_values bigint, n_lines bigint"
QUARANTINE_SCHEMA = "src_file string, src_row bigint, order_number bigint, line_item int, reason string"


def _sales_rows(batch: DataFrame) -> DataFrame:
    """Raw feed rows to stored sales rows with their stamp (dates parsed)."""
    from tillroll.functions import parse_mdy
    cols = [parse_mdy(c).alias(c) if c in ("order_date", "delivery_date") else F.col(c) for c in SALES_COLUMNS]
    return batch.select(*cols, *STAMP)


def _quarantine_rules():
    return [("null_key", F.col("order_number").isNull() | F.col("line_item").isNull()),
            ("currency_length", F.length("currency_code") > 3)]


class SalesStreamApplier:
    """``foreachBatch`` function applying order-line batches to the state
    tables under ``state_dir``.

    ``quarantine``: divert rows failing validation (NULL key part, currency
    code over 3 characters) to ``state_dir/quarantine`` instead of applying
    them. ``products``: keep the units of each product, which are valued at
    current prices when read, so that a price correction reaches old lines too.
    """

    def __init__(self, state_dir: str, quarantine: bool = False, months: bool = False,
                 products: bool = False):
        self.state_dir = state_dir.rstrip("/")
        self.quarantine = quarantine
        self.months = months
        self.products = products

    def _dir(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if self.quarantine:
            checked = batch.withColumn("reason", first_failure(_quarantine_rules()))
            if not _committed(spark, self._dir("quarantine"), epoch):
                _write_epoch(checked.where(F.col("reason").isNotNull())
                             .select("src_file", "src_row", "order_number", "line_item", "reason"),
                             self._dir("quarantine"), epoch)
            batch = checked.where(F.col("reason").isNull()).drop("reason")
        else:
            batch = batch.where(F.col("order_number").isNotNull() & F.col("line_item").isNotNull())

        sales, part = keyed_table(spark, self.state_dir, "sales"), f"{epoch:012d}"
        if all(part_id < part for part_id, _ in sales.parts()):
            stored = sales.rows_of(batch.select(*KEYS).distinct(), before=part).withColumn("stored", F.lit(True))
            rows = stored.unionByName(_sales_rows(batch).withColumn("stored", F.lit(False)))
            last = latest_per_key(rows, KEYS, order_by=[*STAMP, "stored"])
            # Rows that actually change (an exact copy or an older correction
            # leaves its key as it was).
            sales.apply(last.where(~F.col("stored")).drop("stored"), part)
        # Totals come from the rows just stored, so the batch is worked through once.
        changed_new = sales.part(part)
        if changed_new is None:
            return
        changed_old = sales.rows_of(changed_new.select(*KEYS), before=part)
        if self.months and not _committed(spark, self._dir("lines_by_month"), epoch):
            self._apply_months(spark, epoch, changed_old, changed_new)
        if self.products and not _committed(spark, self._dir("units_by_product"), epoch):
            self._apply_products(spark, epoch, changed_old, changed_new)

    def _apply_months(self, spark, epoch, old: DataFrame, new: DataFrame) -> None:
        delta = (old.select(month_label("order_date").alias("order_month"), F.lit(-1).alias("d"))
                 .unionByName(new.select(month_label("order_date").alias("order_month"), F.lit(1).alias("d"))))
        counts = _state_before(spark, self._dir("lines_by_month"), epoch, MONTHS_STATE)
        merged = (counts.select("order_month", F.col("order_count").alias("d")).unionByName(delta)
                  .groupBy("order_month").agg(F.sum("d").cast("bigint").alias("order_count"))
                  .where(F.col("order_count") != 0))
        _write_epoch(merged, self._dir("lines_by_month"), epoch)

    def _apply_products(self, spark, epoch, old: DataFrame, new: DataFrame) -> None:
        def counted(lines: DataFrame, sign: int) -> DataFrame:
            return lines.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
                (F.coalesce(F.sum("quantity"), F.lit(0)) * sign).alias("units"),
                (F.count("quantity") * sign).alias("n_values"), (F.count(F.lit(1)) * sign).alias("n_lines"))

        state = _state_before(spark, self._dir("units_by_product"), epoch, PRODUCTS_STATE)
        merged = (state.unionByName(counted(old, -1)).unionByName(counted(new, 1)).groupBy("product_key")
                  .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("units", "n_values", "n_lines")))
                  .where(F.col("n_lines") != 0))
        _write_epoch(merged, self._dir("units_by_product"), epoch)


def category_revenue(units: DataFrame, products: DataFrame) -> DataFrame:
    """Value the units of each product at its current price, and add them up by category."""
    value = F.when(F.col("n_values") > 0, F.col("units") * F.col("price"))
    return (units.join(products, "product_key").groupBy("category")
            .agg(F.sum(value).cast("decimal(38,2)").alias("total_revenue")))


def run_sales_stream(spark: SparkSession, feed_path: str, state_dir: str, checkpoint: str,
                     applier: SalesStreamApplier, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start the stream; with ``available_now`` process what has arrived and stop."""
    stream = read_order_lines_stream(spark, feed_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(applier).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _state_root(spark: SparkSession, root: str, job: str) -> str:
    return default_warehouse(spark, root, f"stream/{job}")


def _run(spark, root, job, applier_kwargs) -> str:
    base = _state_root(spark, root, job)
    applier = SalesStreamApplier(f"{base}/state", **applier_kwargs)
    run_sales_stream(spark, f"{root.rstrip('/')}/order_lines.parquet", f"{base}/state",
                     f"{base}/checkpoint", applier)
    return f"{base}/state"


def stream_upsert_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order-line feed into the stored sales table and return it."""
    state = _run(spark, root, "sales", {})
    return stored_table(spark, state, "sales")


def stream_lines_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines per order month, maintained while lines stream in."""
    state = _run(spark, root, "lines_by_month", {"months": True})
    return current_state(spark, f"{state}/lines_by_month", MONTHS_STATE)


def stream_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product category, maintained while lines stream in."""
    state = _run(spark, root, "revenue_by_category", {"products": True})
    units = current_state(spark, f"{state}/units_by_product", PRODUCTS_STATE)
    return category_revenue(units, Star(spark, root).products(["category", "price"]))


def stream_quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines diverted to quarantine by streaming validation; the rest
    flow into the stored sales table."""
    state = _run(spark, root, "quarantine", {"quarantine": True})
    versions = [p for _, p in _epoch_versions(spark, f"{state}/quarantine")]
    if not versions:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(*versions)
