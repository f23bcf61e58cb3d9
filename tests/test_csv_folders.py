"""CSV files that are split among tasks, against Python's csv module. All records are made up for these tests."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tillroll.plans.undeclared_csv import load_undeclared_csv
from tillroll.sources.csv_folders import read_csv_records
from tillroll.sources.landing import field_value
from tillroll.sources.tables import read_current


def invented_file(rng, n, end):
    """Records with quoted commas, quotes and line breaks, and blank lines between them."""
    parts = ["a", "é", " ", ",", '"', "\n", "\r\n", "", "long text " * 9]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(["id", "text", "more"])
    for i in range(n):
        writer.writerow([i, "".join(rng.choices(parts, k=rng.randint(0, 6))), "x"])
        out.write(end * (rng.random() < 0.05))
    return out.getvalue()


@pytest.fixture
def small_splits(spark):
    """Cuts files into blocks of 2000 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_split_files_equal_the_csv_module(spark, tmp_path, small_splits):
    rng, want = random.Random(2), {}
    kinds = [("utf-8", "\n"), ("utf-8-sig", "\r\n"), ("cp1252", "\n"), ("utf-16", "\r\n"), ("utf-8", "\r\n")]
    folder = tmp_path / "in"
    folder.mkdir()
    for k, (encoding, end) in enumerate(kinds):
        text = invented_file(rng, 900, end)
        text = text[:-len(end)] if k % 2 else text
        (folder / f"file {k}+.csv").write_bytes(text.encode(encoding))
        want[f"file {k}+.csv"] = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
    (folder / "open.csv").write_text('a\n1\n"never closed\n2\n')
    (folder / "header.csv").write_text("a,b\n")
    (folder / "empty.csv").write_text("")
    records, _ = read_csv_records(spark, str(folder), str(tmp_path / "staging"))
    rows = records.select("file_name", "names", "record_number", F.transform("fields", field_value).alias("f")).collect()
    assert {(r.file_name, len(r.names)) for r in rows if r.record_number is None} == {
        ("header.csv", 2), *((name, 3) for name in want)}
    got = {name: {} for name in want}
    for r in rows:
        if r.record_number:
            got[r.file_name][r.record_number] = [x or "" for x in r.f]
    for name, expected in want.items():
        assert [got[name][i + 1] for i in range(len(got[name]))] == expected


def test_utf16_files_are_split_too(spark, tmp_path, small_splits):
    rng, want = random.Random(3), {}
    folder = tmp_path / "in"
    folder.mkdir()
    for name, encoding, start in (("little.csv", "utf-16-le", "\ufeff"), ("big.csv", "utf-16-be", "\ufeff\r\n")):
        text = invented_file(rng, 900, "\r\n")
        (folder / name).write_bytes((start + text).encode(encoding))
        want[name] = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
    (folder / "open.csv").write_bytes('a\n"never closed\n'.encode("utf-16"))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "2000")  # no longer file may be one value
    try:
        records, _ = read_csv_records(spark, str(folder), str(tmp_path / "staging"))
        rows = records.select("file_name", "names", "record_number", F.transform("fields", field_value).alias("f")).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert {(r.file_name, *r.names) for r in rows} == {(name, "id", "text", "more") for name in want}
    for name, expected in want.items():
        got = {r.record_number: [x or "" for x in r.f] for r in rows if r.file_name == name and r.record_number}
        assert [got[i + 1] for i in range(len(got))] == expected


def test_utf16_characters_can_hold_the_bytes_of_a_line_break(spark, tmp_path):
    for name, encoding, text in (("little.csv", "utf-16-le", "\u0a05\u0100"), ("big.csv", "utf-16-be", "\u0100\u0a05")):
        (tmp_path / name).write_bytes(f"\ufeffa,b\n{text},1\n2,{text}\n".encode(encoding))
    records, _ = read_csv_records(spark, str(tmp_path), str(tmp_path / "staging"))
    got = {(r.file_name, r.record_number): r.fields for r in records.where("record_number > 0").collect()}
    assert got == {("little.csv", 1): ["\u0a05\u0100", "1"], ("little.csv", 2): ["2", "\u0a05\u0100"],
                   ("big.csv", 1): ["\u0100\u0a05", "1"], ("big.csv", 2): ["2", "\u0100\u0a05"]}


def test_undeclared_files_become_typed_tables(spark, tmp_path):
    files = {"in/shop/1.csv": "Key,Price.,Open,Note\n007,1.5,true,\n7,NA,False,NA\n", "in/shop/2.csv": 'Note,Key,New\n" x",8,-\n',
             "in/shop/bad.csv": 'Key\n"1', "in/other.csv": "n\n0\n-0.0\n1e1\n10\n", "in/none/1.csv": "a\n", "in/lf/1.csv": 'k\n"7\n"\n'}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    store = str(tmp_path / "store")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in load_undeclared_csv(spark, str(tmp_path / "in"), store).collect()}
    assert got == {
        ("shop", "Key"): ("bigint", 3, 0, 2), ("shop", "Price."): ("double", 3, 2, 1), ("shop", "Open"): ("boolean", 3, 1, 2),
        ("shop", "Note"): ("string", 3, 2, 1), ("shop", "New"): ("string", 3, 2, 1), ("files", "n"): ("double", 4, 0, 2),
        ("none", "a"): ("double", 0, 0, 0), ("lf", "k"): ("string", 1, 0, 1)}
    assert sorted(r.Key for r in read_current(spark, f"{store}/shop").collect()) == [7, 7, 8]
    assert [r.file_name for r in read_current(spark, f"{store}/_quarantine/unreadable_files").collect()] == ["shop/bad.csv"]
    kept = load_undeclared_csv(spark, str(tmp_path / "in"), str(tmp_path / "verbatim"), missing=[""]).collect()
    assert ("shop", "Note", "string", 3, 1, 2) in set(map(tuple, kept))


def test_undeclared_utf16_files_can_be_longer_than_one_value(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/long.csv").write_bytes(("Key,Note\n" + "".join(f'{i},"a\n{i % 7}"\n' for i in range(500))).encode("utf-16"))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "2000")
    try:
        got = load_undeclared_csv(spark, str(tmp_path / "in"), str(tmp_path / "store")).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert set(map(tuple, got)) == {("files", "Key", "bigint", 500, 0, 500), ("files", "Note", "string", 500, 0, 7)}
