"""Mix sources to target weights without repeating any of them too often.

Every source is due its weight's share of all words. A source that would have
to be read more than ``most_epochs`` times is clamped there, and what it can't
deliver goes to the others in proportion to their weights, until none is above.
All of it, sampling included, is plain DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll.llm.storage import stored
from tillroll.llm.words import WORD_PATTERN

BUCKETS = 1024


def source_targets(sources: DataFrame, most_epochs: int = 3) -> DataFrame:
    """Add ``target`` to sources with a ``source_size`` and a ``weight``.

    The level at which water stands is the same for all sources per unit of
    weight. Taking sources in the order in which they overflow, it is the
    highest level that leaves what's left within the next source's limit.
    """
    limit = F.col("source_size") * most_epochs
    order = Window.orderBy(limit / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    fits = F.when(level * F.col("weight") <= limit, level)
    return (sources.withColumn("level", fits)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight"))).drop("level"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("id"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3, seed: int = 17) -> DataFrame:
    """Say how much of each document a mix of all sources takes.

    Sources in the order of their code points, null last, have ``weights`` in
    turns. A document's size is its number of words. Adds, in place of columns
    of the same names, ``size``, ``source_size``, ``target`` (its source's) and
    ``taken``: the words to take, repeats counted. A source is read whole as
    often as its target allows; of the last reading, documents are taken in a
    seeded order, and the one at the target's edge only in part. Reruns agree.
    Null and empty texts have size 0; rows with the same id are taken alike.
    """
    ours = ("size", "source_size", "target", "taken")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
    sized = (rows.select("source", "size", _draw(seed).alias("draw"), "id")
             .withColumn("bucket", F.pmod("draw", F.lit(BUCKETS))))
    held = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "source-sizes")
    ranked = (held.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1)
    words = F.round("target").cast("long")
    plan = source_targets(ranked.withColumn("weight", weight), most_epochs).select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).alias("epochs"),
        F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0).alias("rest"))
    # The bucket, and in it the document, at which the last reading ends.
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (held.withColumn("upto", F.sum("size").over(upto))
            .join(plan, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest")))
            .select("of", F.col("bucket").alias("edge"), (F.col("rest") - F.col("upto") + F.col("size")).alias("missing")))
    edge = stored(edge, "source-edges")
    inside = Window.partitionBy("source").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (sized.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("edge")))
            .withColumn("upto", F.sum("size").over(inside))
            .where((F.col("upto") >= F.col("missing")) & (F.col("upto") - F.col("size") < F.col("missing")))
            .select(F.col("source").alias("ending"), F.struct("bucket", "draw", "id").alias("end"),
                    (F.col("missing") - F.col("upto") + F.col("size")).alias("part")))
    plan = stored(plan.join(last, F.col("of").eqNullSafe(F.col("ending")), "left").drop("ending", "rest"), "mix-plan")
    place = F.struct(F.pmod(_draw(seed), F.lit(BUCKETS)).alias("bucket"), _draw(seed).alias("draw"), F.col("id"))
    extra = F.when(place < F.col("end"), F.col("size")).when(place == F.col("end"), F.col("part")).otherwise(0)
    taken = F.col("epochs") * F.col("size") + extra
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c not in ours),
                    "size", "source_size", "target", taken.cast("long").alias("taken")))


def repeated_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """Turn ``size`` and ``taken`` into rows: a document as often as it is taken whole, then its first words."""
    readings = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("reading", F.explode(F.sequence(F.lit(1), readings)))
    part = F.col("taken") - (F.col("reading") - 1) * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), F.lit(0)), 1,
                                       part.cast("int")), " ")
    return (rows.withColumn(text_col, F.when(part < F.col("size"), first_words).otherwise(F.col(text_col)))
            .drop("reading", "size", "source_size", "target", "taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2 and 3 in turns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
