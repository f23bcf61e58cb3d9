"""Folders of CSV files of any size.

Spark splits files at line breaks, but a line break may lie within quotes. So
lines are read first, each with its number of quotes. A line begins a record if
the number of quotes before it is even. Quotes are summed up per block of a
file, and blocks are then searched side by side; only records that reach over
several lines are put together from them. No task ever holds a whole file.

Files in UTF-16 are split at line breaks of two bytes. These bytes can also
meet in the middle of two rare characters; a file that has such a place is read
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on_skewed_key
from tillroll.sources.landing import csv_fields, field_value, latin_text, split_csv_files
from tillroll.sources.tables import qualified_path, write_version

UTF16_MARKS = {"UTF-16LE": bytearray(b"\xff\xfe"), "UTF-16BE": bytearray(b"\xfe\xff")}
UTF8_MARK = bytearray(b"\xef\xbb\xbf")


def _reader(spark: SparkSession):
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .option("ignoreCorruptFiles", "true"))


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files below ``folder``: path as Spark names it, file_name (path below the folder), exported_at (time of
    the last change) and n_bytes. No file is opened."""
    below = len(qualified_path(spark, folder)) + 2
    files = _reader(spark).format("binaryFile").load(folder)
    return files.select(F.col("_metadata.file_path").alias("path"), F.expr(f"substring(path, {below})").alias("file_name"),
                        F.col("modificationTime").alias("exported_at"), F.col("length").alias("n_bytes"))


def _raw_lines(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Every line's bytes with its file, its block and its place there."""
    return _reader(spark).option("encoding", encoding).option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("line"))


def _lines(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Every line with its file, its block, its place there, the bytes read for it and its number of quotes. Lines in
    UTF-16 are turned into UTF-8."""
    lines = _raw_lines(spark, paths, encoding).withColumn("n_read", F.octet_length("line") + len("\n".encode(encoding)))
    if encoding in UTF16_MARKS:
        lines = lines.withColumn("line", F.decode("line", encoding).cast("binary"))
    plain = F.decode("line", "ISO-8859-1")
    return lines.withColumn("quotes", F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit(""))))


def _block_starts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each block of the files that can be read by lines, whether it begins within quotes, and the file's encoding.

    A file is left out if its lines are still in UTF-16, if a part of it couldn't
    be read or if its last quote is never closed.
    """
    blocks = lines.groupBy("path", "block").agg(
        F.sum("quotes").alias("quotes"), F.sum("n_read").alias("n_read"),
        F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("is_utf8"),
        F.min_by(F.substring("line", 1, 2), "at").alias("mark"))
    file = Window.partitionBy("path")
    before = F.sum("quotes").over(file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.join(files.select("path", "n_bytes"), "path").select(
        "path", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("begins_open"),
        F.bool_and("is_utf8").over(file).alias("is_utf8"), F.first("mark").over(file.orderBy("block")).alias("mark"),
        # A last line without an end counts one or two bytes too many, and a byte order mark of UTF-8 is skipped.
        (F.sum("n_read").over(file) - F.col("n_bytes")).between(-3, 2).alias("complete"),
        (F.sum("quotes").over(file) % 2 == 0).alias("closed"))
    return blocks.where(F.col("closed") & F.col("complete") & ~F.col("mark").isin(*map(F.lit, UTF16_MARKS.values())))


def _placed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with the number of their record in the block, without blank lines between records."""
    starts = _block_starts(lines, files).select("path", "block", "begins_open", "is_utf8")
    block = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = (F.sum("quotes").over(block) - F.col("quotes") + F.col("begins_open").cast("int")) % 2 == 1
    marked = (F.col("block") == 0) & (F.count(F.lit(1)).over(block) == 1) & (F.substring("line", 1, 3) == F.lit(UTF8_MARK))
    line = F.when(marked, F.substring("line", 4, 2_147_483_647)).otherwise(F.col("line"))
    blank = F.col("line").isin(F.lit(bytearray(b"")), F.lit(bytearray(b"\r")))
    return (lines.join(starts, ["path", "block"]).withColumns({"within": within, "line": line})
            .where(F.col("within") | ~blank)
            .withColumn("number", F.sum((~F.col("within")).cast("long")).over(block)).drop("begins_open", "n_read"))


def _text(line: str, is_utf8: str) -> Column:
    return F.when(F.col(is_utf8), F.col(line).cast("string")).otherwise(latin_text(F.col(line)))


def read_csv_records(spark: SparkSession, folder: str, staging: str) -> tuple[DataFrame, str]:
    """Every record of the CSV files below ``folder``: file_name, exported_at, ``names`` (the header's), record_number
    (from 1 after the header) and the raw ``fields``. Blank lines are skipped.

    Each file also has a row without record_number and fields; a file that can't
    be read has no rows at all. Lines are kept below ``staging`` meanwhile; the
    second value is that folder, for the caller to remove once the records are used.
    """
    files = list_csv_files(spark, folder)
    by_lines, whole = _utf16_files(spark, folder, files)
    placed = _placed_lines(_lines(spark, folder), files)
    for encoding, paths in by_lines.items():
        placed = placed.union(_placed_lines(_lines(spark, paths, encoding), files))
    path = write_version(placed, f"{staging}/csv_lines")
    placed = spark.read.schema(placed.schema).parquet(path)

    begun = placed.groupBy("path", "block").agg(F.max("number").alias("begun"))
    earlier = F.sum("begun").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    numbered = placed.join(begun.select("path", "block", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["path", "block"])
    numbered = numbered.select("path", (F.col("earlier") + F.col("number")).alias("number"), "block", "at", "within",
                               "quotes", _text("line", "is_utf8").alias("text"))
    is_whole = ~F.col("within") & (F.col("quotes") % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "text")))
    joined = numbered.where(~is_whole).groupBy("path", "number").agg(
        F.array_join(F.transform(pieces, lambda piece: piece.text), "\n").alias("text"))
    records = numbered.where(is_whole).select("path", "number", "text").union(joined).select(
        "path", "number", csv_fields(F.regexp_replace("text", r"\r\z", "")).alias("fields"))

    headers = records.where("number = 1").select("path", F.transform("fields", field_value).alias("names"))
    headers = headers.join(files, "path").select("path", "file_name", "exported_at", "names")
    rest = join_on_skewed_key(records.where("number > 1"), headers, "path").select(
        "file_name", "exported_at", "names", (F.col("number") - 1).alias("record_number"), "fields")
    none = headers.select("file_name", "exported_at", "names", F.lit(None).cast("bigint").alias("record_number"),
                          F.lit(None).cast("array<string>").alias("fields"))
    return rest.union(none).union(_whole_files(spark, folder, whole)), path


def _utf16_files(spark: SparkSession, folder: str, files: DataFrame) -> tuple[dict[str, list[str]], list[str]]:
    """The files in UTF-16 that can be read by lines, by their byte order, and those that can't."""
    # As many names as there are such files; Spark's driver lists all files anyway.
    first = _raw_lines(spark, folder).where("block = 0").groupBy("path").agg(
        F.min_by(F.substring("line", 1, 2), "at").alias("mark"))
    marked = first.where(F.col("mark").isin(*map(F.lit, UTF16_MARKS.values()))).join(files, "path").select("file_name", "mark")
    found = [(f"{folder.rstrip('/')}/{r.file_name}", r.mark) for r in marked.collect()]
    by_lines, whole = {}, []
    for encoding, mark in UTF16_MARKS.items():
        paths = sorted(path for path, own in found if own == mark)
        if paths:
            # Where a line break was seen within characters, the lines beside it have an odd number of bytes.
            odd = _raw_lines(spark, paths, encoding).where(F.octet_length("line") % 2 == 1).select("path").distinct()
            torn = {f"{folder.rstrip('/')}/{r.file_name}" for r in odd.join(files, "path").select("file_name").collect()}
            whole += sorted(torn)
            if len(torn) < len(paths):
                by_lines[encoding] = [path for path in paths if path not in torn]
    return by_lines, whole


def _whole_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """The records of these files, each file read as one value."""
    names = "file_name string, exported_at timestamp, names array<string>, record_number bigint, fields array<string>"
    if not paths:
        return spark.createDataFrame([], names)
    below = len(qualified_path(spark, folder)) + 2
    whole = (spark.read.format("binaryFile").option("ignoreCorruptFiles", "true")
             .load(paths)
             .select(F.expr(f"substring(path, {below})").alias("file_name"), F.col("modificationTime").alias("exported_at"),
                     "content"))
    records = split_csv_files(whole)
    files_only = records.select("file_name", "exported_at", "names").distinct().select(
        "*", F.lit(None).cast("bigint").alias("record_number"), F.lit(None).cast("array<string>").alias("fields"))
    return records.where("record_number is not null").union(files_only)
