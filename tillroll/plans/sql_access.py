"""SQL on the stored tables, under the names that analysts know from the original database.

Text compares as it did there: without regard to case and accents. Spark does
that by a string collation on the columns, so joins, groups, DISTINCT and
filters need no change in the queries.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.csv_exports import EXPORT_HEADERS
from tillroll.plans.warehouse import STORED_TABLES, compact_tables, default_warehouse, load_warehouse, stored_table
from tillroll.sources.tables import new_version_id, write_version

IGNORE_CASE_AND_ACCENTS = "UNICODE_CI_AI"
RESULTS = "statement int, row_number bigint, row_values array<string>"

# A statement reaches to the next semicolon that is not part of a text, a quoted name or a comment.
STATEMENT = re.compile(r"""(?:[^;'"`/-]|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|[/-])+""", re.DOTALL)
COMMENT = re.compile(r"--[^\n]*|/\*.*?\*/", re.DOTALL)

#: The eleven standard reports. A group whose spellings differ shows the smallest one. Lines are added up by key before
#: they meet names, so text is compared once for each product or customer and not for each line.
STANDARD_REPORTS_SCRIPT = """
-- Top ten products by units sold
SELECT min(p.`Product Name` COLLATE UTF8_BINARY) AS product_name, sum(s.Quantity) AS total_quantity_sold
FROM (SELECT ProductKey, sum(Quantity) AS Quantity FROM Sales GROUP BY ProductKey) s
JOIN Products p ON s.ProductKey = p.ProductKey
GROUP BY p.`Product Name` ORDER BY total_quantity_sold DESC NULLS LAST, product_name NULLS FIRST LIMIT 10;

-- Revenue per product category
SELECT min(p.Category COLLATE UTF8_BINARY) AS category, sum(s.Quantity * p.`Unit Price USD`) AS total_revenue
FROM (SELECT ProductKey, sum(Quantity) AS Quantity FROM Sales GROUP BY ProductKey) s
JOIN Products p ON s.ProductKey = p.ProductKey
GROUP BY p.Category ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST;

-- Top ten customer cities by revenue
SELECT min(c.City COLLATE UTF8_BINARY) AS city, sum(s.revenue) AS total_sales
FROM (SELECT s.CustomerKey, sum(s.Quantity * p.`Unit Price USD`) AS revenue
      FROM Sales s JOIN Products p ON s.ProductKey = p.ProductKey GROUP BY s.CustomerKey) s
JOIN Customers c ON s.CustomerKey = c.CustomerKey
GROUP BY c.City ORDER BY total_sales DESC NULLS LAST, city NULLS FIRST LIMIT 10;

-- Customers by age
SELECT CAST(floor(datediff(DATE'2025-01-01', Birthday) / 365) AS INT) AS age, count(*) AS customer_count
FROM Customers GROUP BY age ORDER BY age NULLS FIRST;

-- Top five products bought by women
SELECT min(p.`Product Name` COLLATE UTF8_BINARY) AS product_name, 'Female' AS gender, sum(s.Quantity) AS total_quantity
FROM (SELECT s.ProductKey, sum(s.Quantity) AS Quantity FROM Sales s JOIN Customers c ON s.CustomerKey = c.CustomerKey
      WHERE c.Gender = 'Female' GROUP BY s.ProductKey) s JOIN Products p ON s.ProductKey = p.ProductKey
GROUP BY p.`Product Name` ORDER BY total_quantity DESC NULLS LAST, product_name NULLS FIRST LIMIT 5;

-- Top five products bought by men
SELECT min(p.`Product Name` COLLATE UTF8_BINARY) AS product_name, 'Male' AS gender, sum(s.Quantity) AS total_quantity
FROM (SELECT s.ProductKey, sum(s.Quantity) AS Quantity FROM Sales s JOIN Customers c ON s.CustomerKey = c.CustomerKey
      WHERE c.Gender = 'Male' GROUP BY s.ProductKey) s JOIN Products p ON s.ProductKey = p.ProductKey
GROUP BY p.`Product Name` ORDER BY total_quantity DESC NULLS LAST, product_name NULLS FIRST LIMIT 5;

-- Customers on file
SELECT count(DISTINCT CustomerKey) AS total_customers FROM Customers;

-- Revenue per customer country
SELECT min(c.Country COLLATE UTF8_BINARY) AS country, sum(s.revenue) AS total_revenue
FROM (SELECT s.CustomerKey, sum(s.Quantity * p.`Unit Price USD`) AS revenue
      FROM Sales s JOIN Products p ON s.ProductKey = p.ProductKey GROUP BY s.CustomerKey) s
JOIN Customers c ON s.CustomerKey = c.CustomerKey
GROUP BY c.Country ORDER BY total_revenue DESC NULLS LAST, country NULLS FIRST;

-- Order lines per month
SELECT date_format(`Order Date`, 'yyyy-MM') AS order_month, count(*) AS order_count
FROM Sales GROUP BY order_month ORDER BY order_month NULLS FIRST;

-- Mean units per order line of each product
SELECT min(p.`Product Name` COLLATE UTF8_BINARY) AS product_name,
       CAST(CAST(sum(s.units) AS DECIMAL(20,0)) / CAST(nullif(sum(s.n), 0) AS DECIMAL(20,0)) AS DECIMAL(14,4))
         AS average_quantity_sold
FROM (SELECT ProductKey, sum(Quantity) AS units, count(Quantity) AS n FROM Sales GROUP BY ProductKey) s
JOIN Products p ON s.ProductKey = p.ProductKey
GROUP BY p.`Product Name` ORDER BY average_quantity_sold DESC NULLS LAST, product_name NULLS FIRST;

-- Revenue and mean line value per customer gender
SELECT min(c.Gender COLLATE UTF8_BINARY) AS gender, sum(s.revenue) AS total_revenue,
       CAST(CAST(sum(s.revenue) AS DECIMAL(38,2)) / CAST(nullif(sum(s.n), 0) AS DECIMAL(20,0)) AS DECIMAL(38,6)) AS average_order_value
FROM (SELECT s.CustomerKey, sum(s.Quantity * p.`Unit Price USD`) AS revenue, count(s.Quantity * p.`Unit Price USD`) AS n
      FROM Sales s JOIN Products p ON s.ProductKey = p.ProductKey GROUP BY s.CustomerKey) s
JOIN Customers c ON s.CustomerKey = c.CustomerKey
GROUP BY c.Gender ORDER BY gender NULLS FIRST;
"""


def open_tables(spark: SparkSession, warehouse: str, collation: str = IGNORE_CASE_AND_ACCENTS) -> None:
    """Offer the stored tables to ``spark.sql`` as temporary views.

    ``Sales``, ``Customers``, ``Products``, ``Stores``, ``Exchange_Rates`` and
    ``Data_Dictionary`` have the columns of the CSV exports (such as
    ``Order Number``); names can be written in any letter case. Text compares by
    ``collation``: pass ``UTF8_BINARY`` to tell all spellings apart. A view
    shows the rows that were stored when it was opened.
    """
    for table in STORED_TABLES:
        stored = stored_table(spark, warehouse, table)
        names = {column: header for header, column in EXPORT_HEADERS[table].items()}
        columns = [F.col(c).cast(f"string collate {collation}") if kind == "string" and collation != "UTF8_BINARY" else F.col(c)
                   for c, kind in stored.dtypes]
        view = stored.select(*(column.alias(names[c]) for column, c in zip(columns, stored.columns, strict=True)))
        view.createOrReplaceTempView(table)


def statements_of(script: str) -> list[str]:
    """The statements of a script, without those that are only comments or blanks."""
    return [s.strip() for s in STATEMENT.findall(script) if COMMENT.sub("", s).strip()]


def _as_text(value: Column) -> Column:
    """Any value as text; numbers lose trailing zeros after the point."""
    return F.regexp_replace(value.cast("string"), r"(\.\d*?[1-9])0+(?=E|\z)|\.0+(?=E|\z)", "$1")


def _numbered_rows(spark: SparkSession, statement: str, number: int, folder: str) -> DataFrame:
    """The rows of a statement in its order. They are written once, and numbered by partition and place there."""
    result = spark.sql(statement)
    columns = [f"c{i}" for i in range(len(result.columns))]
    kinds = [kind for _, kind in result.dtypes]
    if not columns:
        return spark.createDataFrame([], RESULTS)
    plain = ("tinyint", "smallint", "int", "bigint", "decimal", "double", "float")
    values = [_as_text(F.col(c)) if kind.startswith(plain) else F.col(c).cast("string")
              for c, kind in zip(columns, kinds, strict=True)]
    rows = result.toDF(*columns).select(F.monotonically_increasing_id().alias("at"), F.array(*values).alias("row_values"))
    path = write_version(rows, f"{folder}/statement={number}")
    rows = spark.read.schema("at bigint, row_values array<string>").parquet(path).withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(parts.select("part", earlier.alias("earlier")), "part").select(
        F.lit(number).alias("statement"),
        (F.col("earlier") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("row_number"), "row_values")


def run_script(spark: SparkSession, warehouse: str, script: str = STANDARD_REPORTS_SCRIPT,
               collation: str = IGNORE_CASE_AND_ACCENTS) -> DataFrame:
    """Run SQL statements, separated by semicolons, on the stored tables of a warehouse.

    Tables and text comparison are those of :func:`open_tables`. Returns the
    rows of all statements: statement (from 1), row_number (from 1, in the
    statement's order) and row_values (its columns as text; NULL stays NULL).
    Results are kept below ``<warehouse>/_results``.
    """
    open_tables(spark, warehouse, collation)
    folder = f"{warehouse}/_results/run={new_version_id()}"
    parts = [_numbered_rows(spark, s, i, folder) for i, s in enumerate(statements_of(script), 1)]
    return reduce(DataFrame.union, parts, spark.createDataFrame([], RESULTS))


def run_sql_script(spark: SparkSession, feeds: str, script: str = STANDARD_REPORTS_SCRIPT) -> DataFrame:
    """Load the feeds into their warehouse and run an analyst's script on what is stored there."""
    warehouse = default_warehouse(spark, feeds, "load")
    load_warehouse(spark, feeds, warehouse)
    # Many queries follow, so what loads have added is merged once and not in each of them.
    compact_tables(spark, warehouse)
    return run_script(spark, warehouse, script)
