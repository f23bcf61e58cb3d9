"""Stored star schema: declared table types, cleaning, upserts and the load.

A load reads the six raw feeds, cleans text dates and money, validates every
row against the declared schema (keys, text lengths, money, rate dates and,
for sales, references to stored customers and products), quarantines the
rejects with a reason and upserts the rest: per key the last row in arrival
order wins, NULLs included. Each load adds its own rows to the stored tables, as
Parquet files that count only once they are complete. So a failed or
interrupted load never leaves a half-written table behind, and a rerun yields
the same tables.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import money_lenient, parse_date_layouts, parse_mdy
from tillroll.operators.constraints import first_failure
from tillroll.operators.current import first_and_last_per_key, latest_per_key
from tillroll.operators.joins import join_on_skewed_key
from tillroll.plans import declarative_sql as R
from tillroll.session import require_shared_dir
from tillroll.sources.feeds import ARRIVAL_ORDER, read_feed
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.tables import file_marks, new_version_id, remove_own, write_version

MONEY_COLUMNS = ("unit_cost_usd", "unit_price_usd")


def _fx_parsed(spark: SparkSession, root: str) -> DataFrame:
    fx = read_feed(spark, root, "fx_rates")
    return fx.withColumn("rate_day", parse_date_layouts("rate_date"))


def clean_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Exchange rates keyed by (date, currency), the last row winning.

    Rate dates are read with the ordered layouts; rows that parse as none are
    left out (the load quarantines them). Currency is verbatim.
    """
    fx = _fx_parsed(spark, root).where(F.col("rate_day").isNotNull())
    fx = fx.withColumn("exchange", F.col("exchange").cast("decimal(10,4)"))
    cur = latest_per_key(fx, ["rate_day", "currency"], ["exchange"])
    return cur.select(F.col("rate_day").alias("rate_date"), "currency", "exchange")


UPSERT_FX_RATES_SQL = f"""
SELECT d AS rate_date, currency, CAST(exchange AS DECIMAL(10,4)) AS exchange FROM (
  SELECT *, {R.layouts('rate_date')} AS d FROM fx_rates) WHERE d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d, currency ORDER BY {R.ARRIVAL_DESC}) = 1
"""


def fx_rates_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The original store's rate upsert, keyed by date alone: per date the
    first row's currency and the last row's rate."""
    fx = _fx_parsed(spark, root).where(F.col("rate_day").isNotNull())
    fx = fx.withColumn("exchange", F.col("exchange").cast("decimal(10,4)"))
    out = first_and_last_per_key(fx, ["rate_day"], ["currency"], ["exchange"])
    return out.select(F.col("rate_day").alias("rate_date"), "currency", "exchange")


UPSERT_FX_RATES_BY_DATE_SQL = f"""
WITH f AS (SELECT *, {R.layouts('rate_date')} AS d FROM fx_rates)
SELECT d AS rate_date,
       arg_min(struct_pack(c := currency), (exported_at, src_file, src_row)).c AS currency,
       CAST(arg_max(struct_pack(e := exchange), (exported_at, src_file, src_row)).e AS DECIMAL(10,4)) AS exchange
FROM f WHERE d IS NOT NULL GROUP BY d
"""


# ---------------------------------------------------------------------------
# Declared schema of the stored tables

STORED_TABLES = ("customers", "products", "stores", "exchange_rates", "data_dictionary", "sales")

STORED_SCHEMAS = {
    "sales": "order_number bigint, line_item int, order_date date, delivery_date date, customer_key bigint, "
             "store_key bigint, product_key bigint, quantity int, currency_code string",
    "customers": "customer_key bigint, gender string, name string, city string, state string, "
                 "state_code string, zip_code string, country string, continent string, birthday date",
    "products": "product_key bigint, product_name string, brand string, color string, "
                "unit_cost_usd decimal(10,2), unit_price_usd decimal(10,2), subcategory_key bigint, "
                "subcategory string, category_key bigint, category string",
    "stores": "store_key bigint, country string, state string, square_meters int, open_date date",
    "exchange_rates": "rate_date date, currency string, exchange decimal(10,4)",
    "data_dictionary": "table_name string, field_name string, description string",
}
STORED_KEYS = {
    "sales": ("order_number", "line_item"), "customers": ("customer_key",),
    "products": ("product_key",), "stores": ("store_key",),
    "exchange_rates": ("rate_date", "currency"), "data_dictionary": ("table_name", "field_name"),
}
FEED_OF = {"sales": "order_lines", "customers": "shoppers", "products": "product_catalog",
           "stores": "outlets", "exchange_rates": "fx_rates", "data_dictionary": "field_docs"}

# Declared text lengths of the stored schema (characters, verbatim).
TEXT_LIMITS = {
    "sales": {"currency_code": 3},
    "customers": {"gender": 10, "state_code": 5, "zip_code": 10, "name": 255, "city": 255, "state": 255,
                  "country": 255, "continent": 255},
    "products": {"color": 50, "product_name": 255, "brand": 255, "subcategory": 255, "category": 255},
    "stores": {"country": 100, "state": 255},
    "exchange_rates": {"currency": 3},
    "data_dictionary": {"table_name": 255, "field_name": 255},
}
STAMP = list(ARRIVAL_ORDER)


def stored_columns(table: str) -> list[str]:
    # Split on commas outside the parentheses of types such as decimal(10,2).
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", STORED_SCHEMAS[table])]


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _length_rule(table: str):
    limits = TEXT_LIMITS[table]
    if not limits:
        return None
    return reduce(lambda a, b: a | b, [F.length(c) > n for c, n in limits.items()])


def classify(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Raw feed rows with stored names and types, the arrival stamp and the
    rejection reason (NULL when the row is accepted).

    Reasons, first failing reported: ``null_key``, ``bad_money`` (cost or
    price text that is not a plain signed decimal or is 10^8 or more),
    ``bad_rate_date`` (no layout reads the rate date), ``text_length``.
    Other unparseable dates are not reasons; they are stored as NULL.
    References of sales lines are checked by :func:`load_warehouse` against
    the stored dimensions.
    """
    return classify_rows(read_feed(spark, root, FEED_OF[table]), table)


def classify_rows(raw: DataFrame, table: str, earlier_rules: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """:func:`classify` for rows with a feed's columns, after ``earlier_rules`` (reason, condition) of their own."""
    rules = [("null_key", _any_null(STORED_KEYS[table]))]
    typed = {}
    if table == "sales":
        typed = {"order_date": parse_mdy("order_date"), "delivery_date": parse_mdy("delivery_date")}
    elif table == "customers":
        typed = {"birthday": parse_mdy("birthday")}
    elif table == "products":
        typed = {c: money_lenient(c) for c in MONEY_COLUMNS}
        rules.append(("bad_money", reduce(lambda a, b: a | b, [
            F.col(c).isNotNull() & money_lenient(c).isNull() for c in MONEY_COLUMNS])))
    elif table == "stores":
        typed = {"open_date": parse_mdy("open_date")}
    elif table == "exchange_rates":
        typed = {"rate_date": parse_date_layouts("rate_date"),
                 "exchange": F.col("exchange").cast("decimal(10,4)")}
        rules.append(("bad_rate_date", parse_date_layouts("rate_date").isNull()))
    length = _length_rule(table)
    if length is not None:
        rules.append(("text_length", length))
    # The null-key rule reads the typed key (a rate date that does not parse
    # is reported as bad_rate_date, not as a NULL key).
    if table == "exchange_rates":
        rules[0] = ("null_key", F.col("currency").isNull())
    reason = first_failure([*earlier_rules, *rules])
    out = [typed[c].alias(c) if c in typed else F.col(c) for c in stored_columns(table)]
    return raw.select(*out, *STAMP, reason.alias("reason"))


def keyed_table(spark: SparkSession, warehouse: str, table: str, keys: Sequence[str] | None = None) -> KeyedTable:
    """A stored table with the arrival stamp of its rows."""
    schema = STORED_SCHEMAS[table] + ", exported_at timestamp, src_file string, src_row bigint"
    return KeyedTable(spark, f"{warehouse}/{table}", schema, STORED_KEYS[table] if keys is None else keys)


def ensure_tables(spark: SparkSession, warehouse: str, tables=STORED_TABLES) -> None:
    """Create each stored table, without rows, if it is missing."""
    for table in tables:
        stored = keyed_table(spark, warehouse, table)
        if not stored.parts():
            stored.apply(spark.createDataFrame([], stored.schema))


def stored_table(spark: SparkSession, warehouse: str, table: str, keys: Sequence[str] | None = None) -> DataFrame:
    """The current rows of a stored table."""
    return keyed_table(spark, warehouse, table, keys).read().select(*stored_columns(table))


def compact_tables(spark: SparkSession, warehouse: str, tables=STORED_TABLES) -> None:
    """Merge the rows that loads have added into one complete version of each table, to keep reads short."""
    for table in tables:
        keyed_table(spark, warehouse, table).compact()


def load_warehouse(spark: SparkSession, feeds: str, warehouse: str | None = None, strict: bool = False) -> DataFrame:
    """Read the six raw feeds, clean, validate, quarantine and upsert them.

    Customer and product references of sales are checked against the stored
    dimensions, those of this load included (a NULL reference passes).
    Rejected rows go to ``<warehouse>/_quarantine/<table>`` with their reason.
    A ``strict`` load with any rejected row stores nothing.
    Returns one row per stored table: rows_read, rows_rejected, rows_stored
    (distinct accepted keys of this load).
    """
    warehouse = warehouse or default_warehouse(spark, feeds, "load")
    return load_tables(spark, warehouse, lambda table: classify(spark, feeds, table), strict)


def load_tables(spark: SparkSession, warehouse: str, classified: Callable[[str], DataFrame],
                strict: bool = False) -> DataFrame:
    """:func:`load_warehouse` for the classified rows that ``classified`` gives for each stored table."""
    ensure_tables(spark, warehouse)
    accepted, counts, staged = {}, {}, []
    for table in STORED_TABLES:
        rows = classified(table)
        if table == "sales":
            rows = _check_references(spark, warehouse, rows, accepted, staged)
        # Checked once; rejects, accepted rows and counts all come from what is written here.
        staged.append(write_version(rows, f"{warehouse}/_staging/checked_{table}"))
        checked = spark.read.schema(rows.schema).parquet(staged[-1])
        write_version(checked.where(F.col("reason").isNotNull()), f"{warehouse}/_quarantine/{table}")
        accepted[table] = checked.where(F.col("reason").isNull())
        counts[table] = tuple(checked.agg(F.count(F.lit(1)), F.count("reason")).first())
    refused = strict and any(rejected for _, rejected in counts.values())
    report = [(table, *counts[table], 0 if refused else keyed_table(spark, warehouse, table).apply(rows))
              for table, rows in accepted.items()]
    for path in staged:
        remove_own(spark, path)
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_rejected bigint, "
                                         "rows_stored bigint")


def _check_references(spark: SparkSession, warehouse: str, rows: DataFrame, accepted: dict[str, DataFrame],
                      staged: list[str]) -> DataFrame:
    """Flag sales lines whose customer or product is neither stored nor among the rows ``accepted`` for its table.

    Unknown keys are found first and written to a folder that is added to
    ``staged``. They are few as a rule, so Spark sends them to the lines
    instead of shuffling whole lines.
    """
    lines, refs = rows, []
    for name, table, col in (("unknown_customer", "customers", "customer_key"),
                             ("unknown_product", "products", "product_key")):
        known = stored_table(spark, warehouse, table).select(col).union(accepted[table].select(col))
        unknown = lines.select(col).where(F.col(col).isNotNull()).distinct().join(known, col, "left_anti")
        staged.append(write_version(unknown, f"{warehouse}/_staging/{name}"))
        unknown = spark.read.schema(unknown.schema).parquet(staged[-1])
        rows = join_on_skewed_key(rows, unknown.withColumn(f"_{name}", F.lit(True)), col, "left")
        refs.append((name, F.col(f"_{name}")))
    reason = F.coalesce(F.col("reason"), first_failure(refs))
    return rows.withColumn("reason", reason).drop(*(f"_{name}" for name, _ in refs))


# ---------------------------------------------------------------------------
# Single-table upserts of one feed into a stored table

def default_warehouse(spark: SparkSession, feeds: str, job: str) -> str:
    """Warehouse folder of one job over ``feeds`` in the session's shared folder.

    Its name follows from the feed files' paths, lengths and times, so feeds
    that are replaced at the same path start with empty tables.
    """
    base = require_shared_dir(spark)
    seen = [feeds.rstrip("/"), *file_marks(spark, feeds)]
    digest = hashlib.sha1("\n".join(seen).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/tillroll/{digest}/{job}"


def upsert_feed(spark: SparkSession, feeds: str, table: str, warehouse: str | None = None,
                keys: list[str] | None = None) -> DataFrame:
    """Upsert one feed into its stored table (last row per key wins, NULLs
    included), skipping only rows that no key can hold, and return the
    published table. ``keys=[]`` appends every row (a keyless table)."""
    warehouse = warehouse or default_warehouse(spark, feeds, "upserts")
    ensure_tables(spark, warehouse, [table])
    rows = classify(spark, feeds, table)
    keys = list(STORED_KEYS[table]) if keys is None else keys
    unusable = _any_null(keys) if keys else F.lit(False)
    if table == "exchange_rates":
        # Currency is part of the key verbatim, NULL included; only a date
        # that no layout reads makes a rate unusable.
        unusable = F.col("rate_date").isNull()
    rows = rows.withColumn("_unusable", F.coalesce(unusable, F.lit(False)))
    write_version(rows.where("_unusable").drop("_unusable"), f"{warehouse}/_quarantine/{table}")
    keyed_table(spark, warehouse, table, keys).apply(rows.where(~F.col("_unusable")))
    return stored_table(spark, warehouse, table, keys)


def upsert_fx_rates(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Insert or update exchange rates on (date, currency), the last row
    winning; rows whose date no layout reads are quarantined."""
    return upsert_feed(spark, feeds, "exchange_rates", warehouse)


def upsert_customers(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Insert or update customers on customer_key, the last row winning."""
    return upsert_feed(spark, feeds, "customers", warehouse)


def upsert_products(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Insert or update products on product_key; money text converted, junk NULL."""
    return upsert_feed(spark, feeds, "products", warehouse)


def upsert_stores(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Insert or update stores on store_key, the last row winning."""
    return upsert_feed(spark, feeds, "stores", warehouse)


def upsert_field_docs(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Insert or update the data dictionary on (table_name, field_name)."""
    return upsert_feed(spark, feeds, "data_dictionary", warehouse)


def append_field_docs(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """The keyless dictionary load: every delivered row is appended to a
    dictionary that starts empty, so repeats accumulate."""
    warehouse = warehouse or f"{default_warehouse(spark, feeds, 'keyless')}/run={new_version_id()}"
    return upsert_feed(spark, feeds, "data_dictionary", warehouse, keys=[])


def upsert_order_lines(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Apply the order-line feed into the stored sales table, export day by
    export day.

    The upsert orders rows by their arrival stamp, so applying the daily
    batches one after another gives the same table as applying them
    together, and re-applying a batch changes nothing. The whole feed is
    therefore merged in one shuffle by key; :func:`apply_batches` applies
    batches separately when they arrive over time.
    """
    return upsert_feed(spark, feeds, "sales", warehouse)


def apply_batches(spark: SparkSession, batches: DataFrame, table: str, warehouse: str,
                  batch_column: str) -> DataFrame:
    """Apply classified rows batch by batch (ascending ``batch_column``),
    for deliveries that arrive over time; each step writes the rows of its
    batch only."""
    keys = list(STORED_KEYS[table])
    ensure_tables(spark, warehouse, [table])
    values = [r[0] for r in batches.select(batch_column).distinct().orderBy(batch_column).collect()]
    for value in values:
        batch = batches.where(F.col(batch_column) == F.lit(value)).where(~_any_null(keys))
        keyed_table(spark, warehouse, table).apply(batch)
    return stored_table(spark, warehouse, table)


def _latest_sql(table: str, keys: str, select: str) -> str:
    return f"SELECT {select} FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {R.ARRIVAL_DESC}) = 1"


UPSERT_CUSTOMERS_SQL = _latest_sql(
    "shoppers", "customer_key",
    "customer_key, gender, name, city, state, state_code, zip_code, country, continent, "
    + R.mdy("birthday") + " AS birthday")
UPSERT_PRODUCTS_SQL = _latest_sql(
    "product_catalog", "product_key",
    "product_key, product_name, brand, color, " + R.money("unit_cost_usd") + " AS unit_cost_usd, "
    + R.money("unit_price_usd") + " AS unit_price_usd, subcategory_key, subcategory, category_key, category")
UPSERT_STORES_SQL = _latest_sql(
    "outlets", "store_key", "store_key, country, state, square_meters, " + R.mdy("open_date") + " AS open_date")
UPSERT_FIELD_DOCS_SQL = _latest_sql("field_docs", "table_name, field_name", "table_name, field_name, description")
APPEND_FIELD_DOCS_SQL = "SELECT table_name, field_name, description FROM field_docs"
UPSERT_ORDER_LINES_SQL = _latest_sql(
    "order_lines", "order_number, line_item",
    "order_number, line_item, " + R.mdy("order_date") + " AS order_date, " + R.mdy("delivery_date")
    + " AS delivery_date, customer_key, store_key, product_key, quantity, currency_code")
