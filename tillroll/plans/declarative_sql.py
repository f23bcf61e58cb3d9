"""SQL building blocks that state the report definitions declaratively.

They are written in a portable dialect (DuckDB over the raw feed tables
registered as views under their own names) and serve as independent
statements of what each query returns, used to test the Spark jobs.
"""

from __future__ import annotations

ARRIVAL_DESC = "exported_at DESC, src_file DESC, src_row DESC"


def latest(table: str, keys: str) -> str:
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY {ARRIVAL_DESC}) = 1")


def mdy(col: str) -> str:
    """M/d/yyyy text to a date, NULL unless the whole text is a real date."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END")


def layouts(col: str) -> str:
    """First of yyyy-MM-dd, M/d/yyyy, yyyy/MM/dd that reads the whole text."""
    return (f"COALESCE("
            f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END, "
            f"{mdy(col)}, "
            f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({col}, '%Y/%m/%d') AS DATE) END)")


def money(col: str) -> str:
    """Lenient money text: strip '$', ',' and white space; plain decimals only."""
    stripped = f"regexp_replace({col}, '[$,\\s]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({stripped}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({stripped} AS DECIMAL(10,2)) END")


def age(col: str, as_of: str = "2025-01-01") -> str:
    return f"CAST(floor((DATE '{as_of}' - {col}) / 365) AS INTEGER)"


CURRENT_TABLES = (
    "WITH cur_lines AS (" + latest("order_lines", "order_number, line_item") + "),\n"
    "cur_customers AS (" + latest("shoppers", "customer_key") + "),\n"
    "cur_products AS (SELECT *, " + money("unit_price_usd") + " AS price FROM ("
    + latest("product_catalog", "product_key") + ")),\n"
    "cur_stores AS (" + latest("outlets", "store_key") + "),\n"
    "priced AS (SELECT l.*, p.product_name, p.category, p.price, l.quantity * p.price AS value "
    "FROM cur_lines l JOIN cur_products p ON l.product_key = p.product_key)\n"
)
