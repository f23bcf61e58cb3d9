"""Cleaning audits: how raw feed text turns into typed values.

Each audit runs the library's own cleaning expressions over the distinct raw
texts of the feeds (or over current rows), so a data team can see exactly
which inputs parse, which become NULL and which the loader refuses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    age_in_years, date_layout_name, money_lenient, money_strict, month_end, month_label,
    parse_date_layouts, parse_mdy,
)
from tillroll.functions.dates import DEFAULT_AS_OF
from tillroll.plans import declarative_sql as R
from tillroll.plans.star import Star
from tillroll.sources.feeds import read_feed

# Raw month/day/year date columns of the feeds.
MDY_DATE_COLUMNS = (
    ("order_lines", "order_date"), ("order_lines", "delivery_date"),
    ("shoppers", "birthday"), ("outlets", "open_date"),
)
MONEY_COLUMNS = ("unit_cost_usd", "unit_price_usd")


def _distinct_texts(spark: SparkSession, root: str, columns) -> DataFrame:
    parts = [read_feed(spark, root, t).select(F.col(c).alias("raw_text")) for t, c in columns]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("raw_text").isNotNull()).distinct()


def parse_mdy_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw M/d/yyyy date text of the feeds and its parsed date."""
    texts = _distinct_texts(spark, root, MDY_DATE_COLUMNS)
    parsed = parse_mdy("raw_text")
    return texts.select("raw_text", parsed.alias("parsed_date"),
                        F.date_format(parsed, "yyyy-MM-dd").alias("iso_text"))


PARSE_MDY_DATES_SQL = f"""
WITH t AS (SELECT order_date AS raw_text FROM order_lines UNION SELECT delivery_date FROM order_lines
           UNION SELECT birthday FROM shoppers UNION SELECT open_date FROM outlets)
SELECT raw_text, {R.mdy('raw_text')} AS parsed_date, strftime({R.mdy('raw_text')}, '%Y-%m-%d') AS iso_text
FROM t WHERE raw_text IS NOT NULL
"""


def parse_rate_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw exchange-rate date text, parsed by the first layout
    (ISO, month/day/year, year/month/day) that reads it whole."""
    texts = _distinct_texts(spark, root, [("fx_rates", "rate_date")])
    return texts.select("raw_text", parse_date_layouts("raw_text").alias("parsed_date"),
                        date_layout_name("raw_text").alias("layout"))


PARSE_RATE_DATES_SQL = f"""
WITH t AS (SELECT DISTINCT rate_date AS raw_text FROM fx_rates WHERE rate_date IS NOT NULL),
p AS (SELECT raw_text,
  CASE WHEN regexp_full_match(raw_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime(raw_text, '%Y-%m-%d') AS DATE) END AS iso,
  {R.mdy('raw_text')} AS mdy,
  CASE WHEN regexp_full_match(raw_text, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN CAST(try_strptime(raw_text, '%Y/%m/%d') AS DATE) END AS ymd
  FROM t)
SELECT raw_text, COALESCE(iso, mdy, ymd) AS parsed_date,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN mdy IS NOT NULL THEN 'mdy' WHEN ymd IS NOT NULL THEN 'ymd_slash' END AS layout
FROM p
"""


def _money_texts(spark, root) -> DataFrame:
    return _distinct_texts(spark, root, [("product_catalog", c) for c in MONEY_COLUMNS])


def parse_money_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw catalog money text, its amount and whether the
    strict loader accepts it."""
    amount = money_strict("raw_text")
    return _money_texts(spark, root).select("raw_text", amount.alias("amount"),
                                            amount.isNotNull().alias("accepted"))


_STRICT_TEXT = "regexp_replace(regexp_replace(raw_text, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g')"
PARSE_MONEY_STRICT_SQL = f"""
WITH t AS (SELECT unit_cost_usd AS raw_text FROM product_catalog UNION SELECT unit_price_usd FROM product_catalog),
a AS (SELECT raw_text, CASE WHEN regexp_full_match({_STRICT_TEXT}, '-?[0-9]+(\\.[0-9]+)?')
                             THEN TRY_CAST({_STRICT_TEXT} AS DECIMAL(10,2)) END AS amount
      FROM t WHERE raw_text IS NOT NULL)
SELECT raw_text, amount, amount IS NOT NULL AS accepted FROM a
"""


def parse_money_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw catalog money text and its lenient amount."""
    return _money_texts(spark, root).select("raw_text", money_lenient("raw_text").alias("amount"))


PARSE_MONEY_LENIENT_SQL = f"""
WITH t AS (SELECT unit_cost_usd AS raw_text FROM product_catalog UNION SELECT unit_price_usd FROM product_catalog)
SELECT raw_text, {R.money('raw_text')} AS amount FROM t WHERE raw_text IS NOT NULL
"""


def customer_ages(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each current customer's birthday and age in whole 365-day years."""
    cur = Star(spark, root).customers(["birthday"])
    return cur.select("customer_key", "birthday", age_in_years("birthday", as_of).alias("age"))


CUSTOMER_AGES_SQL = R.CURRENT_TABLES + f"""
SELECT customer_key, {R.mdy('birthday')} AS birthday, {R.age(R.mdy('birthday'))} AS age FROM cur_customers
"""


def line_values(spark: SparkSession, root: str) -> DataFrame:
    """Each current order line's price and value (quantity x current price);
    lines with an unknown product keep a NULL price."""
    priced = Star(spark, root).priced_lines([], how="left")
    return priced.select("order_number", "line_item", "product_key", "quantity", "price", "value")


LINE_VALUES_SQL = R.CURRENT_TABLES + """
SELECT l.order_number, l.line_item, l.product_key, l.quantity, p.price, l.quantity * p.price AS value
FROM cur_lines l LEFT JOIN cur_products p ON l.product_key = p.product_key
"""


def order_months(spark: SparkSession, root: str) -> DataFrame:
    """Each current order line's order month as ``yyyy-MM`` and as its last day."""
    cur = Star(spark, root).lines(["order_date"])
    return cur.select("order_number", "line_item", "order_date",
                      month_label("order_date").alias("order_month"),
                      month_end("order_date").alias("month_end"))


ORDER_MONTHS_SQL = R.CURRENT_TABLES + f"""
SELECT order_number, line_item, {R.mdy('order_date')} AS order_date,
       strftime({R.mdy('order_date')}, '%Y-%m') AS order_month, last_day({R.mdy('order_date')}) AS month_end
FROM cur_lines
"""
