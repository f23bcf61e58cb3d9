"""Inbound CSV files delivered as bytes: encoding detection and decoding.

Each landing row holds one whole file. Detection, decoding and CSV record
splitting are built-in column expressions evaluated per file, so the work is
spread over the files and stays inside the JVM; no file is ever gathered on
the driver or in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# CSV header of the inbound customer files -> column name.
CUSTOMER_HEADER = {
    "CustomerKey": "customer_key", "Gender": "gender", "Name": "name", "City": "city",
    "State": "state", "State Code": "state_code", "Zip Code": "zip_code", "Country": "country",
    "Continent": "continent", "Birthday": "birthday",
}


def _cp1252_block() -> tuple[str, str]:
    """Characters that windows-1252 assigns to bytes 0x80-0x9F, paired with
    the Latin-1 control characters those bytes decode to. Built from Python's
    codec so the table is the standard one."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_SRC, _CP1252_DST = _cp1252_block()


def detect_encoding(content: Column) -> Column:
    """Encoding label from the whole content, decided in this order:
    UTF-16 byte order mark, UTF-8 byte order mark followed by valid UTF-8,
    plain ASCII, valid UTF-8, otherwise windows-1252."""
    head2 = F.substring(content, 1, 2)
    text = content.cast("string")
    valid_utf8 = F.is_valid_utf8(text)
    rest = F.substring(content, 4, 2_147_483_647).cast("string")
    return (F.when(head2.isin(F.lit(bytearray(b"\xff\xfe")), F.lit(bytearray(b"\xfe\xff"))), F.lit("UTF-16"))
            .when((F.substring(content, 1, 3) == F.lit(bytearray(b"\xef\xbb\xbf"))) & F.is_valid_utf8(rest),
                  F.lit("UTF-8-SIG"))
            .when(valid_utf8 & (F.length(text) == F.octet_length(content)), F.lit("ascii"))
            .when(valid_utf8, F.lit("utf-8"))
            .otherwise(F.lit("windows-1252")))


def latin_text(content: Column) -> Column:
    """Text of bytes in windows-1252."""
    return F.translate(F.decode(content, "ISO-8859-1"), _CP1252_SRC, _CP1252_DST)


def decode_content(content: Column, encoding: Column) -> Column:
    """Text of the file in its detected encoding, without a byte order mark."""
    text = (F.when(encoding == "UTF-16", F.decode(content, "UTF-16"))
            .when(encoding == "UTF-8-SIG", F.decode(F.substring(content, 4, 2_147_483_647), "UTF-8"))
            .when(encoding.isin("ascii", "utf-8"), F.decode(content, "UTF-8"))
            .otherwise(latin_text(content)))
    return F.regexp_replace(text, "^﻿", "")


# A record: quoted segments (which may hold commas, doubled quotes and line
# breaks) and unquoted characters other than line breaks. CRLF and LF end it.
CSV_RECORD = r'(?:"[^"]*+"|[^"\r\n])++'
# A field: starts at the beginning or right after a comma; quoted or not.
CSV_FIELD = r'(?<![^,])(?:"(?:[^"]|"")*+"|[^,"]*+)'


def csv_records(text: Column) -> Column:
    """Array of the file's records (blank lines are skipped)."""
    return F.regexp_extract_all(text, F.lit(CSV_RECORD), 0)


def csv_fields(record: Column) -> Column:
    """Array of a record's raw fields (quotes still in place)."""
    return F.regexp_extract_all(record, F.lit(CSV_FIELD), 0)


def field_value(raw: Column) -> Column:
    """Field text: a quoted field is unquoted (a doubled quote is one quote);
    an empty unquoted field is NULL; everything else is verbatim."""
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).when(raw == "", F.lit(None)).otherwise(raw)


def split_csv_files(files: DataFrame) -> DataFrame:
    """One row per data record: the other columns of ``files``, the header's ``names``, ``record_number`` (1-based
    after the header) and the raw ``fields``.

    The header is taken from each file's own record list before the records
    are exploded, so it needs no join or window. A file with nothing but a
    header gives one row without record number; an empty file gives none.
    """
    others = [c for c in files.columns if c != "content"]
    text = decode_content(F.col("content"), detect_encoding(F.col("content")))
    split = files.select(*others, csv_records(text).alias("records")).where(F.size("records") > 0)
    names = F.transform(csv_fields(F.element_at("records", 1)), field_value)
    exploded = split.select(*others, names.alias("names"),
                            F.posexplode_outer(F.slice("records", 2, 2_147_483_647)).alias("pos", "record"))
    return exploded.select(*others, "names", (F.col("pos") + 1).cast("bigint").alias("record_number"),
                           csv_fields(F.col("record")).alias("fields"))


def named_fields(header: dict[str, str]) -> list[Column]:
    """A text column for each entry of ``header`` (name in the file: column) of records that
    :func:`split_csv_files` returned; NULL where the file lacks it."""
    out = []
    for csv_name, column in header.items():
        idx = F.array_position("names", csv_name).cast("int")
        raw = F.when((idx > 0) & (idx <= F.size("fields")), F.try_element_at("fields", idx))
        out.append(field_value(raw).alias(column))
    return out


def decode_csv_files(files: DataFrame, header: dict[str, str] = CUSTOMER_HEADER) -> DataFrame:
    """Every data record of every file: file_name, record_number, then one text column per ``header`` entry."""
    records = split_csv_files(files.select("file_name", "content")).where(F.col("record_number").isNotNull())
    return records.select("file_name", "record_number", *named_fields(header))


# Text a spreadsheet-style CSV reader treats as missing (the pandas defaults).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
                  "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_TEXT = ("True", "False", "true", "false", "TRUE", "FALSE")


def present(value: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """The text, or NULL for a missing-value token."""
    return F.when(~value.isin(*missing), value)


def infer_types(records: DataFrame, columns: list[str], missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Per column: the type a spreadsheet-style reader would infer after
    turning missing-value tokens into NULL, and the NULL count.

    'bigint' when every value is an integer that fits 64 bits, else 'double'
    for decimal or exponent numbers, else 'boolean', else 'string'; a column
    with no value left is 'double'. One pass: values are unpivoted to
    (column, value) pairs and all tests are aggregated per column.
    """
    pairs = records.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    pairs = pairs.select("column_name", present(F.col("value"), missing).alias("value"))
    known = F.col("value").isNotNull()
    is_int = F.col("value").rlike(INTEGER_TEXT) & F.col("value").try_cast("bigint").isNotNull()
    stats = pairs.groupBy("column_name").agg(
        F.count_if(~known).alias("null_count"),
        F.count_if(known).alias("n"),
        F.count_if(known & is_int).alias("n_int"),
        F.count_if(known & F.col("value").rlike(NUMBER_TEXT)).alias("n_num"),
        F.count_if(known & F.col("value").isin(*BOOLEAN_TEXT)).alias("n_bool"))
    kind = (F.when(F.col("n") == 0, "double").when(F.col("n_int") == F.col("n"), "bigint")
            .when(F.col("n_num") == F.col("n"), "double").when(F.col("n_bool") == F.col("n"), "boolean")
            .otherwise("string"))
    return stats.select("column_name", kind.alias("inferred_type"), "null_count")
