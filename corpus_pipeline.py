"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and all but the
last return the same columns. ``run`` writes what a stage returns to the shared
folder and hands the written table on, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.mixing import mix_sources, repeated_documents
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import score_quality
from tillroll.llm.simhash_dedup import group_near_duplicates
from tillroll.llm.storage import stored
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.tokens import default_vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of bad quality than of good.

    Where labels are too few to tell, only documents labelled bad go.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(docs, labels)
    if any(r.text_score is None for r in scored.select("text_score").take(1)):
        return docs.join(labels.where("quality = 0"), "doc_id", "left_anti").select(docs.columns)
    return scored.where("quality_score >= 0.5").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Rows with one id are one document."""
    copies = group_near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document holds. A document of which nothing is left goes."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its weight's share of all words."""
    mixed = repeated_documents(mix_sources(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2048 that hold the same mixture of sources."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
