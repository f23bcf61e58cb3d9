"""Score toxicity with one Kneser-Ney language model for each class of text.

Both models count in how many labelled documents words and pairs of words
occur. What a model has seen rarely or never, it takes from shared backoff
counts: in how many documents of the whole corpus a word occurs, of any label
or none. A document's score is the difference of its log likelihoods by both
models, per word.

Only what some toxic text holds can speak for or against toxicity; anything
else counts alike for both classes. So toxic texts, which are few, are counted
first, and of all others only expressions found there. All counts are tables,
joined to the documents that hold the expressions. Filters of fixed size keep
expressions out of shuffles that say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.logistic import fitted
from tillroll.llm.storage import stored
from tillroll.llm.words import gram_codes, slices, word_codes, words_of
from tillroll.operators.joins import join_on_skewed_key

ERRORS, LEAST = 3, 5
NUMBERS = ("spread", "toxic", "ordinary")
CODED_BYTES = 1 << 18  # coding takes some fifty times the text in memory
#: Places in a filter, and how many of them one row of its table holds.
BITS, ROW_BITS = 1 << 26, 1 << 15
EVERYTHING = np.full(BITS // 8, 255, np.uint8)
#: Letters make words; case, digits and marks don't matter.
NOT_LETTERS = np.ones(256, dtype=bool)
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = NOT_LETTERS[128:] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, of each word with the next one, and each text's first word."""
    codes, pairs, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", CODED_BYTES):
        words = words_of(part.column("text"), NOT_LETTERS)
        codes.append(word_codes(words._replace(data=LOWER[words.data])))
        pairs.append(np.resize(gram_codes(codes[-1], 2), len(codes[-1])))  # the last word has no next one
        counts.append(np.diff(words.first))
    return np.concatenate(codes), np.concatenate(pairs), np.cumsum(np.concatenate(counts))


def _inner(first: np.ndarray, words: int) -> np.ndarray:
    """The positions at which a pair begins."""
    inner = np.ones(max(0, words - 1), dtype=bool)
    edges = first[1:-1]
    inner[edges[(edges > 0) & (edges < words)] - 1] = False
    return np.flatnonzero(inner)


def _per_text(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code first stands in each text that holds it, by code, and how often it is there."""
    order = np.lexsort((text, codes))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return order[new], np.diff(np.append(np.flatnonzero(new), len(codes)))


def _counted(batches: Iterator[pa.RecordBatch], column: str, pairs: bool, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts each word and, if asked for, each pair occurs that the filter lets through.

    A pair comes with its second word, and a word with itself. A last row
    without a code counts all words, whatever the filter says.
    """
    total = 0
    for batch in batches:
        for part in slices(batch, "text"):
            codes, grams, first = _codes(part.column("text"))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            at, _ = _per_text(codes, text)
            total += len(at)
            begin = _inner(first, len(codes)) if pairs else np.zeros(0, np.int64)
            code, word = np.concatenate([codes, grams[begin]]), np.concatenate([codes, codes[begin + 1]])
            holder = np.concatenate([text, text[begin]])
            some = _may_hold(bits, code)
            code, word, holder = code[some], word[some], holder[some]
            at, _ = _per_text(code, holder)
            new = np.flatnonzero(np.append(True, code[at][1:] != code[at][:-1])) if len(at) else at
            yield _counts(column, code[at][new].view(np.int64), word[at][new].view(np.int64), np.diff(np.append(new, len(at))))
    yield _counts(column, [None], [None], [total])


def _counts(column: str, *values: object) -> pa.RecordBatch:
    code, word, texts = (pa.array(x, pa.int64()) for x in values)
    none = pa.array(np.zeros(len(texts), np.int64))
    return pa.RecordBatch.from_arrays([code, word, *(texts if c == column else none for c in NUMBERS)],
                                      names=["code", "word", *NUMBERS])


def _filter_of(codes: DataFrame) -> np.ndarray:
    """A bit for each place that a ``code`` falls on: of one size, however many codes there are."""
    place = F.col("code").bitwiseAND(F.lit(BITS - 1))
    rows = (codes.groupBy(F.shiftright(place, ROW_BITS.bit_length() - 1).alias("row"))
            .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(ROW_BITS - 1))).alias("bits")).toArrow())
    out = np.zeros((BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, bits in zip(rows.column("row").to_pylist(), rows.column("bits").to_pylist(), strict=True):
        out[row] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _may_hold(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """False only for codes that the filter was not made of."""
    place = codes.view(np.int64) & (BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _among(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_may_hold(bits, batch.column("code").to_numpy()))).select(["id", "text"])


def _said(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words and pairs of each text that the filter lets through, and one row for the text itself."""
    for batch in batches:
        for part in slices(batch, "text"):
            codes, pairs, first = _codes(part.column("text"))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            at, _ = _per_text(codes, text)
            different = np.bincount(text[at], minlength=part.num_rows)
            begin = _inner(first, len(codes))
            code, holder = np.concatenate([codes, pairs[begin]]), np.concatenate([text, text[begin]])
            some = _may_hold(bits, code)
            code, holder = code[some], holder[some]
            at, times = _per_text(code, holder)
            own = np.arange(part.num_rows)
            holder = np.concatenate([own, holder[at]])
            row = part.column("row").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [part.column("tag").take(pa.array(holder)), *map(pa.array, (
                    row[holder], np.concatenate([row, code[at].view(np.int64)]), np.concatenate([0 * own, times]),
                    np.diff(first)[holder], different[holder], (np.arange(len(holder)) < len(own)).astype(np.int64)))],
                names=["tag", "row", "code", "times", "words", "different", "copies"])


def _discounted(count: Column, backoff: Column) -> Column:
    """What is left of counts beyond those that the backoff makes likely.

    The discount covers one occurrence and ``ERRORS`` standard errors, so that
    rare expressions keep to the backoff.
    """
    beyond = count - backoff
    return backoff + F.signum(beyond) * F.greatest(F.abs(beyond) - 1 - ERRORS * F.sqrt(backoff), F.lit(0.0))


def _with_ratio(counts: DataFrame, totals: dict[str, int], toxic: Column | None = None, different: Column | None = None) -> DataFrame:
    """Add the toxic to ordinary log likelihood ratio of each word, and what a pair adds to that of its second word.

    As Kneser-Ney's lower order does, counts say in how many texts something
    occurs, not how often. Words back off to the corpus, pairs to their second
    word. ``toxic`` and ``different`` are the class and the number of different
    words of a text that is to count as unseen.
    """
    own = {"toxic": F.lit(0), "ordinary": F.lit(0)} if toxic is None else {"toxic": toxic, "ordinary": 1 - toxic}
    total = {k: F.lit(float(totals[k])) - (0 if different is None else own[k] * different) for k in own}
    shared = F.col("spread") / F.lit(float(totals["spread"]))
    texts = F.col("toxic") + F.col("ordinary") - own["toxic"] - own["ordinary"]
    # In steps, so that each value is computed once.
    counts = counts.withColumns({f"due_{k}": total[k] * shared for k in own})
    counts = counts.withColumns({f"lower_{k}": _discounted(F.col(f"word_{k}") - own[k], F.col(f"due_{k}")) for k in own})
    # Of the texts with a pair, each class is due the share that it has of the second word.
    counts = counts.withColumns({
        f"share_{k}": texts * F.col(f"lower_{k}") / (F.col("lower_toxic") + F.col("lower_ordinary")) for k in own})
    counts = counts.withColumns({f"pair_{k}": _discounted(F.col(k) - own[k], F.col(f"share_{k}")) for k in own})
    of_word = F.log(F.col("lower_toxic") / F.col("lower_ordinary"))
    silent = (texts < 2) | (F.col("toxic") - own["toxic"] < 1)
    return counts.withColumn("ratio", F.when(silent, 0.0).when(
        F.col("code") == F.col("word"), of_word - F.log(total["toxic"] / total["ordinary"])).otherwise(
        F.log(F.col("pair_toxic") / F.col("pair_ordinary")) - of_word))


def _per_word(said: DataFrame) -> DataFrame:
    """Each text's toxic log likelihood less its ordinary one, per word. Equal texts of one ``tag`` share a row."""
    sums = said.groupBy("tag", "row").agg(
        F.sum(F.col("times") * F.coalesce("ratio", F.lit(0.0))).alias("total"), F.max("words").alias("words"),
        F.sum("copies").alias("copies"))
    # Sums come in any order; rounding makes reruns agree.
    return sums.select("tag", "row", "copies", F.round(
        F.col("total") / (F.col("copies") * F.greatest("words", F.lit(1))), 12).alias("per_word"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their ids, from which no label is learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = 2_000) -> DataFrame:
    """Return each document's id and ``score``: the chance that it is toxic.

    ``labels`` has the id and ``toxic`` (1, 0 or null for unknown); pass only
    rows to learn from. The models learn from all of them, the backoff counts
    come from all documents, and all are scored over their whole texts. Only
    the final scale is fitted to at most ``sample`` documents of each class,
    drawn by a hash of their ids. A null or empty text gets the score of a text
    that speaks for neither class. Where a class has fewer than five labelled
    documents, all scores are the share of toxic ones.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).cast(kind).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {bool(r.toxic): r["count"] for r in known.groupBy("toxic").count().collect()}
    share = sizes.get(True, 0) / max(1, sum(sizes.values()))
    drawn = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("id"), "id").limit(sample) for x in (1, 0)]
    tried = texts.join(F.broadcast(drawn[0].union(drawn[1])), "id")  # 2 * sample labels at most
    found = {r.toxic: r["count"] for r in tried.groupBy("toxic").count().collect()}
    if min(found.get(1, 0), found.get(0, 0)) < LEAST:
        return texts.select(F.col("id").alias(id_col), F.lit(float(share)).alias("score"))

    def counted(texts: DataFrame, column: str, bits: np.ndarray) -> DataFrame:
        return texts.select("text").mapInArrow(
            partial(_counted, column=column, pairs=column != "spread", bits=bits),
            f"code long, word long, {', '.join(f'{c} long' for c in NUMBERS)}")

    def summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("code", "word").agg(*(F.sum(c).alias(c) for c in NUMBERS))

    def labelled(toxic: int) -> DataFrame:
        """Only texts that may have the label are shuffled to meet it."""
        some = known.where(F.col("toxic") == toxic)
        bits = _filter_of(some.select(F.xxhash64("id").alias("code")))
        return (texts.select("id", "text", F.xxhash64("id").alias("code"))
                .mapInArrow(partial(_among, bits=bits), f"id {kind}, text string").join(some, "id"))

    bad = stored(summed(counted(labelled(1), "toxic", EVERYTHING)), "toxic-counts")
    bits = _filter_of(bad.where("code is not null").select("code"))
    counts = stored(
        summed(bad.union(counted(texts, "spread", bits)).union(counted(labelled(0), "ordinary", bits)))
        .where("code is null or toxic > 0 and toxic + ordinary > 1"), "toxicity-counts")
    every = counts.where("code is null").first()
    totals = {c: max(1, every[c]) for c in NUMBERS}
    of_word = counts.where("code = word").select(
        "word", "spread", F.col("toxic").alias("word_toxic"), F.col("ordinary").alias("word_ordinary"))
    known = stored(join_on_skewed_key(counts.where("code is not null").drop("spread"), of_word, "word"),
                   "toxicity-expressions")

    said = "row long, code long, times long, words long, different long, copies long"
    row = F.xxhash64("id", "text").alias("row")
    # The scale is fitted to texts as if the models hadn't seen them.
    tried = tried.select(F.col("toxic").alias("tag"), row, "text").mapInArrow(
        partial(_said, bits=_filter_of(known)), f"tag int, {said}")
    unseen = _per_word(_with_ratio(join_on_skewed_key(tried, known, "code", "left"), totals, F.col("tag"), F.col("different"))
                       ).orderBy("row", "tag").toPandas()
    toxic = unseen.tag.to_numpy(float)
    weight = np.where(toxic > 0, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    scale = fitted(unseen[["per_word"]].to_numpy(), toxic, weight, penalty=1e-2)

    model = stored(_with_ratio(known, totals).where("abs(ratio) > 1e-9").select("code", "ratio"), "toxicity-ratios")
    # Expressions that differ from their backoff are few, so few rows are shuffled.
    telling = texts.select(F.col("id").alias("tag"), row, "text").mapInArrow(
        partial(_said, bits=_filter_of(model)), f"tag {kind}, {said}")
    scored = _per_word(join_on_skewed_key(telling, model, "code", "left"))
    place = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (F.col("per_word") - float(scale.mean[0])) / float(scale.scale[0])))
    odds = place * float(scale.weights[0]) + float(scale.weights[1])
    return (scored.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(F.col("tag").alias(id_col), (1 / (1 + F.exp(-odds))).alias("score")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the toxicity of every document; a third of the labels is left for checking."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
