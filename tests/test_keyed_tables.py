"""Stored tables: a batch writes its own rows, whatever the size of the table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.sources.keyed_tables import KeyedTable, key_ranges


def test_batches_add_their_rows_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k bigint, v string, at int", ["k"], ["at"])
    assert table.read().count() == 0
    assert table.apply(spark.range(5000).select(F.col("id").alias("k"), F.lit("a").alias("v"), F.lit(1).alias("at"))) == 5000

    def apply(*rows):
        return table.apply(spark.createDataFrame(rows, "k bigint, v string, at int"))

    assert apply((7, "b", 2), (7, None, 3)) == 1
    assert apply((8, "old", 0), (5000, "new", 1)) == 2
    wrote = [spark.read.parquet(path).count() for _, path in table.parts()]
    assert wrote == [5000, 1, 2]

    def check():
        assert table.read().count() == 5001
        assert {r.k: r.v for r in table.read().where("k in (7, 8, 5000)").collect()} == {7: None, 8: "a", 5000: "new"}

    check()
    table.compact()
    assert len(table.parts()) == 1
    check()
    # Changes after the new version count too.
    assert apply((8, "c", 4)) == 1
    assert table.read().where("k = 8").first().v == "c"
    keys = spark.createDataFrame([(8,)], "k bigint")
    assert table.rows_of(keys, before=table.parts()[-1][0]).first().v == "a"


def rows_scanned(frame):
    """Rows that the Parquet scans of a query have returned."""
    frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(s.metrics().apply("numOutputRows").value() for s in scans if s.nodeName().startswith("Scan parquet"))


def test_lookups_skip_rows_of_other_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k bigint, v string, at int", ["k"], ["at"])
    n = 400_000
    scattered = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.lit("a").alias("v"), F.lit(1).alias("at"))
    table.apply(scattered)
    # A day's new orders and a few corrections of old ones.
    keys = spark.createDataFrame([(k,) for k in [*range(n - 500, n + 500), 17, n // 2]], "k bigint")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = table.rows_of(keys)
        assert rows_scanned(found) < n / 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {r.k for r in found.collect()} == {*range(n - 500, n), 17, n // 2}


def test_ranges_hold_all_keys(spark):
    for values in ([5], [None], [-9, 0, 10 ** 12, None], [i * i for i in range(3000)], []):
        keys = spark.createDataFrame([(v,) for v in values], "k bigint")
        assert keys.where(key_ranges(keys, "k")).count() == len([v for v in values if v is not None])
