"""The operators on texts against brute-force versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import mixing, packing, quality, simhash_dedup, substring_dedup, token_attribution, toxicity
from tillroll.llm.tokens import default_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def frame(spark, rows):
    """Documents with a column that clashes with one that operators add."""
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t), "clash") for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    passage, copy = make(80), make(120)
    rows = [(i, make(rng.choice([0, 1, 3, 49, 50, 51, 200])), f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, f"{make(i)}\n{passage}\t{make(30)}", "s0") for i in range(12)]
    rows += [(200 + i, copy, None) for i in range(6)] + [(300, copy.upper(), "s1"), (301, copy + " x", "s1")]
    return [*rows, (400, None, "s1"), (401, "", "s2"), (402, " \n\t ", "s2"), (403, "a " * 3000, None)]


@pytest.mark.parametrize("lengthen_above", [0, 3, 2000])
def test_repeated_passages_equal_brute_force(spark, texts, lengthen_above):
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(
        frame(spark, texts), lengthen_above=lengthen_above).collect()}
    first = {}
    split = {i: WORD.findall(t or "") for i, t, _ in texts}
    for i, words in sorted(split.items()):
        for p in range(len(words) - 49):
            first.setdefault(tuple(words[p:p + 50]), i)
    for i, words in split.items():
        kept = [True] * len(words)
        for p in range(len(words) - 49):
            if first[tuple(words[p:p + 50])] < i:
                kept[p:p + 50] = [False] * 50
        assert got[i].kept_text == " ".join(w for w, k in zip(words, kept, strict=True) if k)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(words) - sum(kept))


def test_fingerprints_and_groups_equal_brute_force(spark, texts):
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in simhash_dedup.group_near_duplicates(frame(spark, texts), tile=8).collect()}
    bits = {}
    for i, text, _ in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[p:p + 4]) for p in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
    assert got == {i: (bits[i], group[i]) for i in bits}


def test_boxes_that_could_hold_links_are_compared():
    rng = np.random.default_rng(1)
    counts = np.unique(rng.integers(4, 13, size=(500, 4)), axis=0)
    box = simhash_dedup.boxes(counts, np.ones(len(counts), np.int64), 20)
    near = set(simhash_dedup.near_boxes(counts, box, 4))
    apart = np.abs(counts[:, None] - counts).sum(axis=2)
    assert {tuple(sorted((int(box[a]), int(box[b])))) for a, b in zip(*np.nonzero(apart <= 4), strict=True)} <= near


def test_packing_is_gapless_and_mixed(spark, texts):
    model = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in texts}
    source = {i: s for i, _, s in texts}
    rows = packing.pack_documents(frame(spark, texts), default_vocabulary(), size=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert piece == ids[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(ids[r.doc_id])
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length, source[r.doc_id]))
    for pieces, size in [(by_doc[i], len(x)) for i, x in ids.items()] + [(p, None) for p in by_sequence.values()]:
        at = 0
        for begin, length, *_ in sorted(pieces, key=lambda x: x[:2]):
            assert begin == at
            at += length
        assert size is None or at == size
    total = sum(map(len, ids.values()))
    assert len(by_sequence) == -(-total // 256)
    for name in set(source.values()):
        share = sum(len(x) for i, x in ids.items() if source[i] == name) / total
        for k in range(len(by_sequence) - 1):
            assert abs(sum(n for _, n, s in by_sequence[k] if s == name) - 256 * share) <= len(set(source.values()))


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_section_tokens_add_up(spark, texts, rule):
    model = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    texts = [*texts, (500, "one \n\n\n two\n\nthree \n", None)]
    total, sections = defaultdict(int), defaultdict(int)
    for r in token_attribution.section_token_counts(frame(spark, texts), default_vocabulary(), rule=rule).collect():
        total[r.doc_id] += r.tokens
        sections[r.doc_id] += 1
    for i, text, _ in texts:
        assert total[i] == len(model.encode(text or "", add_special_tokens=False).ids)
        assert sections[i] == max(1, len((text or "").splitlines()))


def test_crossing_tokens_follow_the_rule():
    ends, borders = np.array([2, 6, 7]), np.array([0, 3, 7])
    assert token_attribution.attributed(ends, borders, "first")[0].tolist() == [0, 0, 1]
    assert token_attribution.attributed(ends, borders, "last")[0].tolist() == [0, 1, 1]
    assert token_attribution.attributed(ends, borders, "most")[0].tolist() == [0, 1, 1]


def test_sources_reach_their_targets(spark, texts):
    mixed = mixing.mix_sources(frame(spark, texts))
    rows = mixed.collect()
    size = {i: len(WORD.findall(t or "")) for i, t, _ in texts}
    held = defaultdict(int)
    for i, _, s in texts:
        held[s] += size[i]
    names, clamped = sorted(held, key=lambda s: (s is None, s or "")), set()
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    while True:
        left = sum(held.values()) - sum(3 * held[s] for s in clamped)
        free = sum(weight[s] for s in names if s not in clamped)
        target = {s: 3 * held[s] if s in clamped else left * weight[s] / free for s in names}
        over = {s for s in names if target[s] > 3 * held[s]} - clamped
        if not over:
            break
        clamped |= over
    taken = defaultdict(int)
    for r in rows:
        assert r.size == size[r.doc_id] and r.source_size == held[r.source] and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert sorted(r.taken for r in rows) == sorted(r.taken for r in mixing.mix_sources(frame(spark, texts)).collect())
    repeated = mixing.repeated_documents(mixed).select("doc_id", "text").collect()
    assert sum(len(WORD.findall(r.text)) for r in repeated) == sum(taken.values())


def invented(rng, n, marks):
    """Made-up words, some of them made-up insults."""
    return " ".join(rng.choice(marks) if marks and rng.random() < 0.05 else
                    "".join(rng.choices("abcdefgh", k=3)) for _ in range(n))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, 100, ["zork", "blarg"] if i % 4 == 0 else []), None) for i in range(600)]
    docs = frame(spark, [*rows, (900, None, None), (901, "", None)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    right = [(score[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.97 and score[900] == score[901] < 0.7
    unknown = toxicity.score_toxicity(docs, labels.where("toxic = 0")).collect()
    assert {r.score for r in unknown} == {0.0}


def test_toxic_words_count_in_every_labelled_document(spark):
    # Invented words stand for a common insult and a rare one.
    rng = random.Random(6)
    insult = lambda i: "" if i % 4 else " grunk" if i % 40 == 0 else " zork"
    docs = frame(spark, [(i, invented(rng, 40, []) + insult(i), None) for i in range(1000)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, sample=12).collect()}
    assert all((score[i] >= 0.7) == (i % 4 == 0) for i in range(800, 1000))


def test_leaving_out_what_no_toxic_text_holds_changes_no_score(spark, monkeypatch):
    rng = random.Random(8)
    docs = frame(spark, [(i, invented(rng, 60, ["zork"] if i % 4 == 0 else []), None) for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    pruned = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    monkeypatch.setattr(toxicity, "_filter_of", lambda codes: toxicity.EVERYTHING)
    assert {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()} == pytest.approx(pruned, abs=1e-9)


def test_very_long_and_repeated_texts(spark):
    end = "<|endoftext|>"
    long = [" " * 1_000_001 + "x", "a" + "\n" * 1_000_000, "ab" * 500_000, "é " * 300_000, "\t" * 1_000_000 + end]
    rows = [(i, t, "s0") for i, t in enumerate([*long, "short text", None])] * 2
    docs = frame(spark, rows)
    model = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    packed = defaultdict(int)
    for r in packing.pack_documents(docs, default_vocabulary()).collect():
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids[r.doc_id][r.start:r.start + r.length]
        packed[r.doc_id] += r.length
    assert packed == {i: 2 * len(x) for i, x in ids.items()}
    tokens = token_attribution.section_token_counts(docs, default_vocabulary()).groupBy("doc_id").sum("tokens").collect()
    assert dict(map(tuple, tokens)) == {i: 2 * len(x) - 2 for i, x in ids.items()}
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    for result in (substring_dedup.remove_repeated_passages(docs), simhash_dedup.group_near_duplicates(docs),
                   mixing.mix_sources(docs), toxicity.score_toxicity(docs, labels), quality.score_quality(docs, labels)):
        assert sorted(r.doc_id for r in result.select("doc_id").collect()) == sorted(i for i, _, _ in rows)
    kept = substring_dedup.remove_repeated_passages(docs).where("doc_id = 3").select("n_words", "n_removed").collect()
    assert set(map(tuple, kept)) == {(300_000, 0)}


def test_quality_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng, 60, []) if i % 3 else "BUY!! $$$ " * rng.randint(5, 50), f"s{i % 7}") for i in range(600)]
    docs = frame(spark, [*rows, (900, None, None)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels)
    score = {r.doc_id: r.quality_score for r in scored.collect()}
    assert scored.columns == [*docs.columns, "text_score", "metadata_score", "quality_score"]
    assert np.mean([(score[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.97
    assert {r.quality_score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {1.0}


def test_few_labels_drop_only_bad_documents(spark, tmp_path):
    docs = frame(spark, [(i, f"text {i}", "s0") for i in range(20)])
    spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, None)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(range(20)) - {1, 2}


def test_empty_tables(spark):
    docs, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (substring_dedup.remove_repeated_passages(docs), simhash_dedup.group_near_duplicates(docs),
                   packing.pack_documents(docs, default_vocabulary()), mixing.mix_sources(docs),
                   token_attribution.section_token_counts(docs, default_vocabulary()),
                   toxicity.score_toxicity(docs, labels), quality.score_quality(docs, labels)):
        assert result.collect() == []


def test_held_out_rows_follow_the_checksum(spark):
    rows = spark.range(50).select("id", toxicity.held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in rows)
