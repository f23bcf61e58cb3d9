"""Cleaning expressions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import (
    age_in_years, date_layout_name, money_lenient, money_strict, parse_date_layouts, parse_mdy,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_parse_mdy_accepts_only_whole_real_dates(spark):
    values = ["1/2/2020", "01/02/2020", "2/30/2020", "13/1/2020", "1/2/20", "2020-01-02",
              "1/2/2020 10:00", " 1/2/2020 ", "", None, "TBD", "2/29/2020", "2/29/2021"]
    got = _one_col(spark, values, parse_mdy)
    d = dt.date(2020, 1, 2)
    assert got == [d, d, None, None, None, None, None, None, None, None, None, dt.date(2020, 2, 29), None]


def test_rate_date_layouts_in_order(spark):
    values = ["2021-03-04", "3/4/2021", "2021/03/04", "2021-3-4", "04.03.2021", "2021/02/30"]
    dates = _one_col(spark, values, parse_date_layouts)
    names = _one_col(spark, values, date_layout_name)
    d = dt.date(2021, 3, 4)
    assert dates == [d, d, d, d, None, None]
    assert names == ["iso", "mdy", "ymd_slash", "iso", None, None]


def test_money_readers(spark):
    values = ["$1,299.99 ", "-$3.50", "$6.625", "abc", "($3.50)", "12.99 USD", "N/A", "",
              "$123456789.00", "$1 299.99", " $5.00\t"]
    strict = _one_col(spark, values, money_strict)
    lenient = _one_col(spark, values, money_lenient)
    assert strict == [Decimal("1299.99"), Decimal("-3.50"), Decimal("6.63"), None, None, None, None, None,
                      None, None, Decimal("5.00")]
    assert lenient == [Decimal("1299.99"), Decimal("-3.50"), Decimal("6.63"), None, None, None, None, None,
                       None, Decimal("1299.99"), Decimal("5.00")]


def test_age_counts_365_day_years(spark):
    df = spark.createDataFrame([(dt.date(1990, 1, 1),), (dt.date(1990, 1, 5),), (dt.date(2025, 6, 1),),
                                (None,)], "b date")
    got = [r[0] for r in df.select(age_in_years("b", dt.date(2025, 1, 1))).collect()]
    # 1990-01-05 is 35 years of 365 days before 2025-01-01 although the
    # calendar age is 34; a future birthday gives a negative age.
    assert got == [35, 35, -1, None]
