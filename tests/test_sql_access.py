"""SQL on the stored tables. Customers and orders are made up for these tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from tillroll.plans import sql_access, warehouse
from tillroll.plans.stored_reports import stored_reports

STAMP = (datetime.datetime(2024, 1, 1), "f")


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sql") / "store")
    people = [(1, "Female", "Montréal"), (2, "female", "MONTREAL"), (3, " Male", "Ålborg"), (4, "male", "Aalborg"), (5, None, None)]
    customers = [(k, g, None, c, None, None, None, "Canada", None, datetime.date(1990, 1, k), *STAMP, k) for k, g, c in people]
    products = [(1, "Café", None, None, None, Decimal("2.50"), 1, "s", 1, "Food"), (2, "cafe", None, None, None, Decimal(10), 1, "s", 1, "FOOD")]
    sales = [(1, i, datetime.date(2020, i, 1), None, 1 + i % 5, 0, 1 + i % 2, i, "USD", *STAMP, i) for i in range(1, 9)]
    for table, rows in (("customers", customers), ("products", [(*p, *STAMP, p[0]) for p in products]), ("sales", sales)):
        stored = warehouse.keyed_table(spark, folder, table)
        stored.apply(spark.createDataFrame(rows, stored.schema))
    warehouse.ensure_tables(spark, folder)
    return folder


def test_tables_are_joined_by_name_in_any_case(spark, store):
    sql_access.open_tables(spark, store)
    rows = spark.sql("""SELECT p.category, sum(S.quantity) FROM SALES s JOIN products P ON s.productkey = p.ProductKey
                        WHERE `order number` = 1 GROUP BY p.Category""").collect()
    assert [r[1] for r in rows] == [36]
    assert all(spark.table(t).count() == 0 for t in ("Stores", "exchange_rates", "Data_Dictionary"))


@pytest.mark.parametrize("collation, cities, women", [("UNICODE_CI_AI", 4, 2), ("UTF8_BINARY", 5, 1)])
def test_spellings_merge_or_stay_apart(spark, store, collation, cities, women):
    script = "SELECT DISTINCT City FROM Customers; SELECT count(*) FROM Customers WHERE Gender = 'Female'"
    rows = sql_access.run_script(spark, store, script, collation).collect()
    assert len([r for r in rows if r.statement == 1]) == cities
    assert [r.row_values for r in rows if r.statement == 2] == [[str(women)]]


def test_results_are_numbered_and_written_as_text(spark, store):
    script = """-- a comment; with a semicolon
      SELECT id, CAST(id AS DECIMAL(10,2)) / 4, DATE'2020-01-02', CAST(NULL AS INT), 'a;b' AS `x;y`, id * 1e10 /* ; */, '1.50'
      FROM range(3000) ORDER BY id DESC; ; -- the end
      CREATE OR REPLACE TEMPORARY VIEW few AS SELECT 1.0D AS one; SELECT one, true FROM few;"""
    rows = sorted(map(tuple, sql_access.run_script(spark, store, script).collect()))
    assert [(r[0], r[1]) for r in rows] == [*((1, i) for i in range(1, 3001)), (3, 1)]
    assert rows[0][2] == ["2999", "749.75", "2020-01-02", None, "a;b", "2.999E13", "1.50"]
    assert rows[2899][2] == ["100", "25", "2020-01-02", None, "a;b", "1E12", "1.50"]
    assert rows[-1][2] == ["1", "true"]


def test_standard_script_equals_the_stored_reports(spark, store):
    """Spellings apart, the script gives what the reports give."""
    names = ["rpt_top_products", "rpt_revenue_by_category", "rpt_top_cities", "rpt_customers_by_age", "rpt_top_products_female",
             "rpt_top_products_male", "rpt_total_customers", "rpt_revenue_by_country", "rpt_orders_by_month",
             "rpt_avg_quantity_by_product", "rpt_revenue_by_gender"]
    want = sorted((names.index(r.report) + 1, r.label or "", float(r.value or 0)) for r in stored_reports(spark, store).collect())
    got = []
    for r in sql_access.run_script(spark, store, collation="UTF8_BINARY").collect():
        values = [v for v in r.row_values if v not in ("Female", "Male") or r.statement == 11]
        got.append((r.statement, "" if r.statement == 7 else values[0] or "", float(values[0 if r.statement == 7 else 1] or 0)))
    assert sorted(got) == want
    merged = [r.row_values for r in sql_access.run_script(spark, store).where("statement in (1, 2, 11)").collect()]
    assert merged[:2] == [["Café", "36"], ["FOOD", "210"]] and [r[0] for r in merged[2:]] == [None, " Male", "Female", "male"]
