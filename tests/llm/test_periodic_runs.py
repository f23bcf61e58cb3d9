"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tillroll.llm.periodic_runs import find_runs, run_digests, runs_of


def all_runs(words, exponent=4, least=6):
    found = []
    for period in range(1, len(words) // exponent + 1):
        at = 0
        while at < len(words) - period:
            begin = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            run = words[begin:at + period]
            shorter = any(run[d:] == run[:-d] for d in range(1, period))
            if len(run) >= max(least, exponent * period) and not shorter:
                found.append((begin, len(run), period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    kinds, out = rng.choice([1, 2, 3, 5, 50]), []
    while len(out) < rng.choice([0, 5, 20, 60, 200]):
        root = [rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
        out += (root * 9)[:rng.randint(1, 8 * len(root))]
        if rng.random() < 0.2:
            out = (out * 5)[:300]
    return out


@pytest.mark.parametrize("exponent, least", [(4, 6), (3, 2), (5, 9)])
def test_runs_equal_a_search_of_all_periods(exponent, least):
    rng = random.Random(exponent)
    for _ in range(200):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 6))]
        first = np.cumsum([0, *map(len, texts)])
        numbers = np.array([x for t in texts for x in t], np.int64)
        start, end, period = runs_of(numbers, np.repeat(np.arange(len(texts)), np.diff(first)), exponent, least)
        want = [(a + int(at), n, q) for at, t in zip(first, texts) for a, n, q in all_runs(t, exponent, least)]
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == want


def test_documents_with_odd_rows(spark):
    rng = random.Random(9)
    texts = {i: " ".join(f"é{x}" for x in repetitive_words(rng)) for i in range(60)}
    texts |= {100: None, 101: "", 102: " \n\t ", 103: "a " * 200_000, 104: "x\ny\t" * 50_000}
    rows = [(i, t, "clash") for i, t in texts.items()] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = run_digests(docs).collect()
    collapsed = {r.doc_id: r.collapsed_text for r in find_runs(docs).collect()}
    assert (collapsed[103], collapsed[104]) == ("a", "x y") and len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = {103: [(0, 200_000, 1)], 104: [(0, 100_000, 2)]}.get(r.doc_id) or all_runs(words)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert find_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_runs(docs, exponent=2)
