"""Web archives by exact round trips, and operators on embeddings against brute force."""

from __future__ import annotations

import hashlib
import io
import struct
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import embedding_dedup, nearest_vectors, web_archives
from tillroll.llm.components import connected_components


def test_pages_survive_the_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>" * 50, 2: "<p>é</p>" * 50, 3: "short", 4: "short", 5: None, 6: "", 7: "x\r\n\r\ny" * 90, 8: "<p>é</p>" * 50}
    urls = {1: "http://a/ü b\r\nX: 1", 2: None}
    pages = spark.createDataFrame([(i, urls.get(i, f"http://a/{i}"), h, "clash") for i, h in html.items()],
                                  "page_id long, url string, html string, payload string")
    archives = web_archives.write_archives(pages, str(tmp_path), size=400)
    got = {r.page_id: r for r in web_archives.read_archives(archives).collect()}
    assert archives.count() > 1 and set(got) == set(html)
    for i, text in html.items():
        payload, first = (text or "").encode(), {2: 1, 8: 1}.get(i)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", first) if first else ("response", None))
        assert got[i].payload is None if first else bytes(got[i].payload) == payload


def test_directory_with_64_bit_places_and_a_comment():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a", b"first")
        package.writestr("b", b"second")
        package.writestr(zipfile.ZipInfo("c"), b"packed", zipfile.ZIP_DEFLATED)
    data = out.getvalue()
    end = data.rfind(b"PK\x05\x06")
    length, begin = struct.unpack_from("<II", data, end + 12)
    # The same directory, named by a ZIP64 record, and a comment that looks like another end.
    wide = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 3, 3, length, begin)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, end, 1)
    comment = b"PK\x05\x06 is no end"
    last = struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, len(comment))
    for whole in (data, data[:end] + wide + locator + last + comment):
        found = web_archives.members(pa.BufferReader(whole))
        assert {name: whole[a:a + n] for name, (a, n) in found.items()} == {"a": b"first", "b": b"second"}
    with pytest.raises(ValueError):
        web_archives.members(pa.BufferReader(b"no archive"))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    groups = np.repeat(rng.normal(size=(12, 24)), 12, axis=0)
    near = groups + rng.normal(size=groups.shape) * np.tile([0, 0.05, 0.2, 0.35], 36)[:, None]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(near)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    return [*rows, *((500 + i, v, 1) for i, v in enumerate(odd)), (600, rows[0][1], None)]


SCHEMA = "vec_id long, embedding array<float>, label int"


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


@pytest.mark.parametrize("tile", [5, 2048])
def test_links_equal_brute_force(spark, vectors, tile):
    frame = spark.createDataFrame(vectors, SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in embedding_dedup.link_near_vectors(frame, tile=tile).collect()}
    part = [(i, np.array(v), x) for i, v, x in vectors if usable(v) and x is not None]
    links = {i: {j for j, w, y in part if i != j and x == y and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93}
             for i, v, x in part}
    group = {i: i for i, _, _ in vectors}
    for _ in part:
        group = {i: min([g, *(group[j] for j in links.get(i, ()))]) for i, g in group.items()}
    assert sum(map(len, links.values())) > 100
    assert got == {i: (len(links.get(i, ())), group[i], group[i] == i) for i in group}


def test_vectors_are_stored_once_and_compared_without_a_shuffle(spark, vectors, capsys):
    frame = spark.createDataFrame([(i, v, x) for i, v, x in vectors if usable(v) and x is not None],
                                  "id long, vector array<float>, label int")
    tiles = embedding_dedup.vector_tiles(frame.union(frame), tile=5)
    assert tiles.selectExpr("sum(size(ids))", "sum(aggregate(members, 0L, (a, b) -> a + b))").first() == (
        frame.select("label", "vector").distinct().count(), 2 * frame.count())
    embedding_dedup.tiles_to_compare(tiles).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Exchange" not in plan


@pytest.mark.parametrize("lengths", [False, True])
def test_nearest_rows_are_found(spark, vectors, lengths):
    rows = [(i, [x * (1 + i % 5) for x in v] if lengths and usable(v) else v, x) for i, v, x in vectors]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest_vectors.nearest(frame, frame.where("vec_id % 10 = 0"), k=7, probe_share=2.0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    part = {i: np.float32(v).astype(float) for i, v, _ in rows if usable(v)}
    assert set(found) == {i for i in part if i % 10 == 0}
    hits = 0
    for i, ranked in found.items():
        best = sorted(((-float((part[i] * w).sum()), j) for j, w in part.items() if j != i))[:7]
        hits += len({j for _, j in best} & {j for j, _ in ranked.values()})
        assert sorted(ranked) == list(range(1, 8))
        assert [ranked[k] for k in sorted(ranked)] == sorted(ranked.values(), key=lambda x: (-x[1], x[0]))
        assert all(abs(score - part[i] @ part[j]) < 1e-9 for j, score in ranked.values())
    assert hits >= 0.9 * 7 * len(found)


@pytest.mark.parametrize("others, copies", [(21, 0), (5, 0), (600, 900)])
def test_nearest_rows_of_short_tables_and_among_copies(spark, others, copies):
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.normal(size=(others, 32)), np.repeat(rng.normal(size=(1, 32)), copies, axis=0)])
    rows = np.float32(rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(float)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], SCHEMA)
    found = {}
    for r in nearest_vectors.nearest(frame, frame.where(f"vec_id % 20 = 0 and vec_id < {others}")).collect():
        found.setdefault(r.query_id, []).append(r.score)
    hits, wanted = 0, min(20, len(rows) - 1)
    for i in range(0, others, 20):
        least = np.sort(np.delete(rows @ rows[i], i))[-wanted]
        assert len(found[i]) == wanted
        hits += sum(score >= least - 1e-9 for score in found[i])
    assert hits >= 0.9 * wanted * len(found)


def test_vector_operators_on_empty_tables(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.link_near_vectors(frame).collect() == []
    assert nearest_vectors.nearest(frame, frame).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 180)] + [(7, 7), (205, 200), (205, 203)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 180)} | {i: 200 for i in (200, 203, 205)}
    assert want == got | {i: i for i in want if i not in got}
