"""Sales reports over the current star schema.

Revenue is quantity times the product's current catalog price; order lines
count as orders. Reports pre-aggregate before they join: product reports sum
units per product key before meeting the catalog, and customer reports sum
per customer before meeting the customer table, so a hot key (a popular
product, the guest-checkout account) is collapsed map-side and no join or
task ever sees a whole hot group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import age_in_years, month_label
from tillroll.functions.dates import DEFAULT_AS_OF
from tillroll.operators.topk import measure_then_label, ranked_top, ranked_top_per_group
from tillroll.plans import declarative_sql as R
from tillroll.plans.star import Star, value_sum


# ---------------------------------------------------------------------------
# Shared pre-aggregations

def units_per_product(star: Star, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per product key (and ``extra`` line columns): units, lines, priced lines."""
    lines = star.lines(["product_key", "quantity", *extra])
    return lines.groupBy("product_key", *extra).agg(
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("quantity").alias("n_qty"),
    )


def product_revenue(star: Star, product_columns: tuple[str, ...] = (),
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Units and revenue per current product (inner join: known products only).

    Summing quantity per product first and pricing the sum equals summing
    quantity x price per line, exactly, in decimal arithmetic.
    """
    per = units_per_product(star, extra)
    products = star.products(["price", *product_columns])
    return (per.join(products, "product_key")
            .withColumn("revenue", F.col("units") * F.col("price"))
            .withColumn("n_values", F.when(F.col("price").isNotNull(), F.col("n_qty")).otherwise(F.lit(0))))


def customer_revenue(star: Star, by: tuple[str, ...] = (), line_columns: tuple[str, ...] = ()) -> DataFrame:
    """Per customer key (and ``by`` product or line columns), over current lines
    joined to current products: revenue, units, lines and priced lines."""
    priced = star.priced_lines(["customer_key", *line_columns], [c for c in by if c not in line_columns])
    return (priced.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key", *by).agg(
                F.sum("value").alias("revenue"),
                F.sum("quantity").alias("units"),
                F.count(F.lit(1)).alias("n_lines"),
                F.count("value").alias("n_values")))


def _with_customers(per_customer: DataFrame, star: Star, columns: list[str]) -> DataFrame:
    return per_customer.join(star.customers(columns), "customer_key")


# ---------------------------------------------------------------------------
# Product reports

def revenue_by_category(spark: SparkSession, root: str | Star) -> DataFrame:
    """Total revenue per product category, largest first."""
    star = Star.of(spark, root)
    per = product_revenue(star, ("category",))
    out = per.groupBy("category").agg(value_sum("revenue").alias("total_revenue"))
    return out.orderBy(*measure_then_label("total_revenue", "category"))


REVENUE_BY_CATEGORY_SQL = R.CURRENT_TABLES + """
SELECT category, CAST(sum(value) AS DECIMAL(38,2)) AS total_revenue
FROM priced GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS FIRST
"""


def top_products(spark: SparkSession, root: str | Star, k: int = 10) -> DataFrame:
    """Top ``k`` product names by units sold (products sharing a name merge)."""
    star = Star.of(spark, root)
    per = product_revenue(star, ("product_name",))
    out = per.groupBy("product_name").agg(F.sum("units").cast("bigint").alias("total_quantity_sold"))
    return ranked_top(out, measure_then_label("total_quantity_sold", "product_name"), k)


TOP_PRODUCTS_SQL = R.CURRENT_TABLES + """
SELECT CAST(row_number() OVER (ORDER BY total_quantity_sold DESC NULLS LAST, product_name ASC NULLS FIRST) AS INTEGER) AS rank,
       product_name, total_quantity_sold
FROM (SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold FROM priced GROUP BY product_name)
ORDER BY rank LIMIT 10
"""


def least_popular_products(spark: SparkSession, root: str | Star, k: int = 10) -> DataFrame:
    """Bottom ``k`` product names by units; never-sold products count as 0."""
    star = Star.of(spark, root)
    per = units_per_product(star)
    products = star.products(["product_name"])
    joined = products.join(per, "product_key", "left")
    out = joined.groupBy("product_name").agg(
        F.coalesce(F.sum(F.coalesce("units", F.lit(0))), F.lit(0)).cast("bigint").alias("total_quantity_sold"))
    order = [F.asc_nulls_first("total_quantity_sold"), F.asc_nulls_first("product_name")]
    return ranked_top(out, order, k)


LEAST_POPULAR_PRODUCTS_SQL = R.CURRENT_TABLES + """
, units AS (SELECT product_key, sum(quantity) AS u FROM cur_lines GROUP BY product_key)
SELECT CAST(row_number() OVER (ORDER BY total_quantity_sold ASC, product_name ASC NULLS FIRST) AS INTEGER) AS rank,
       product_name, total_quantity_sold
FROM (SELECT p.product_name, CAST(sum(COALESCE(u.u, 0)) AS BIGINT) AS total_quantity_sold
      FROM cur_products p LEFT JOIN units u ON p.product_key = u.product_key GROUP BY p.product_name)
ORDER BY rank LIMIT 10
"""


def avg_quantity_by_product(spark: SparkSession, root: str | Star) -> DataFrame:
    """Mean units per order line for each product name, largest first."""
    star = Star.of(spark, root)
    per = product_revenue(star, ("product_name",))
    out = per.groupBy("product_name").agg(F.sum("units").alias("s"), F.sum("n_qty").alias("n"))
    # Same arithmetic as Spark's decimal average: a 38-digit quotient, then
    # one half-up rounding to four places.
    avg = F.when(F.col("n") > 0, (F.col("s").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)"))
                 .cast("decimal(14,4)"))
    out = out.select("product_name", avg.alias("average_quantity_sold"))
    return out.orderBy(*measure_then_label("average_quantity_sold", "product_name"))


AVG_QUANTITY_BY_PRODUCT_SQL = R.CURRENT_TABLES + """
, g AS (SELECT product_name, CAST(sum(quantity) AS HUGEINT) AS s, count(quantity) AS n FROM priced GROUP BY product_name)
SELECT product_name,
       CASE WHEN n > 0 THEN CAST(CAST((2 * s * 10000 + n) // (2 * n) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(14,4)) END
         AS average_quantity_sold
FROM g ORDER BY average_quantity_sold DESC NULLS LAST, product_name ASC NULLS FIRST
"""


def store_contribution(spark: SparkSession, root: str | Star) -> DataFrame:
    """Each store's revenue and share of the total; unknown stores are kept."""
    star = Star.of(spark, root)
    per = product_revenue(star, extra=("store_key",))
    by_store = per.groupBy("store_key").agg(value_sum("revenue").alias("total_revenue"))
    stores = star.stores(["country", "state"])
    joined = by_store.join(stores, "store_key", "left")
    # The grand total is a one-row aggregate of the per-store rows, used as
    # a scalar subquery: no join against the data.
    grand = by_store.select(F.sum("total_revenue")).scalar()
    share = F.when(grand != 0, F.col("total_revenue").cast("double") / grand.cast("double"))
    return joined.select("store_key", "country", "state", "total_revenue", share.alias("share"))


STORE_CONTRIBUTION_SQL = R.CURRENT_TABLES + """
, s AS (SELECT store_key, CAST(sum(value) AS DECIMAL(38,2)) AS total_revenue FROM priced GROUP BY store_key)
SELECT s.store_key, o.country, o.state, s.total_revenue,
       CASE WHEN t.grand <> 0 THEN CAST(s.total_revenue AS DOUBLE) / CAST(t.grand AS DOUBLE) END AS share
FROM s LEFT JOIN cur_stores o ON s.store_key = o.store_key
CROSS JOIN (SELECT sum(total_revenue) AS grand FROM s) t
"""


def revenue_by_category_month(spark: SparkSession, root: str | Star) -> DataFrame:
    """Revenue and line count per product category and order month."""
    star = Star.of(spark, root)
    per = product_revenue(star, ("category",), extra=("order_date",))
    per = per.withColumn("order_month", month_label("order_date"))
    return per.groupBy("order_month", "category").agg(
        F.sum("n_lines").cast("bigint").alias("lines"), value_sum("revenue").alias("total_revenue"))


REVENUE_BY_CATEGORY_MONTH_SQL = R.CURRENT_TABLES + f"""
SELECT strftime({R.mdy('order_date')}, '%Y-%m') AS order_month, category,
       count(*) AS lines, CAST(sum(value) AS DECIMAL(38,2)) AS total_revenue
FROM priced GROUP BY 1, 2
"""


def store_revenue_by_month(spark: SparkSession, root: str | Star) -> DataFrame:
    """Revenue and lines per store and order month."""
    star = Star.of(spark, root)
    per = product_revenue(star, extra=("store_key", "order_date"))
    per = per.withColumn("order_month", month_label("order_date"))
    return per.groupBy("store_key", "order_month").agg(
        F.sum("n_lines").cast("bigint").alias("lines"), value_sum("revenue").alias("total_revenue"))


STORE_REVENUE_BY_MONTH_SQL = R.CURRENT_TABLES + f"""
SELECT store_key, strftime({R.mdy('order_date')}, '%Y-%m') AS order_month,
       count(*) AS lines, CAST(sum(value) AS DECIMAL(38,2)) AS total_revenue
FROM priced GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Customer reports

def _revenue_by_customer_attribute(spark, root, attribute: str, measure: str) -> DataFrame:
    star = Star.of(spark, root)
    per = _with_customers(customer_revenue(star), star, [attribute])
    return per.groupBy(attribute).agg(value_sum("revenue").alias(measure))


def revenue_by_country(spark: SparkSession, root: str | Star) -> DataFrame:
    """Total revenue per customer country, largest first."""
    out = _revenue_by_customer_attribute(spark, root, "country", "total_revenue")
    return out.orderBy(*measure_then_label("total_revenue", "country"))


REVENUE_BY_COUNTRY_SQL = R.CURRENT_TABLES + """
SELECT c.country, CAST(sum(p.value) AS DECIMAL(38,2)) AS total_revenue
FROM priced p JOIN cur_customers c ON p.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_revenue DESC NULLS LAST, c.country ASC NULLS FIRST
"""


def top_cities(spark: SparkSession, root: str | Star, k: int = 10) -> DataFrame:
    """Top ``k`` customer city names by revenue (same name in other states merges)."""
    out = _revenue_by_customer_attribute(spark, root, "city", "total_sales")
    return ranked_top(out, measure_then_label("total_sales", "city"), k)


TOP_CITIES_SQL = R.CURRENT_TABLES + """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank,
       city, total_sales
FROM (SELECT c.city, CAST(sum(p.value) AS DECIMAL(38,2)) AS total_sales
      FROM priced p JOIN cur_customers c ON p.customer_key = c.customer_key GROUP BY c.city)
ORDER BY rank LIMIT 10
"""


def revenue_by_gender(spark: SparkSession, root: str | Star) -> DataFrame:
    """Total revenue and mean line value per gender value (verbatim)."""
    star = Star.of(spark, root)
    per = _with_customers(customer_revenue(star), star, ["gender"])
    out = per.groupBy("gender").agg(value_sum("revenue").alias("total_revenue"),
                                    F.sum("n_values").alias("n"))
    # One half-up rounding of the exact quotient to six places.
    avg = F.when(F.col("n") > 0, (F.col("total_revenue") / F.col("n").cast("decimal(20,0)"))
                 .cast("decimal(38,6)"))
    return out.select("gender", "total_revenue", avg.alias("average_order_value"))


REVENUE_BY_GENDER_SQL = R.CURRENT_TABLES + """
, g AS (SELECT c.gender, sum(p.value) AS total, CAST(sum(p.value) * 100 AS HUGEINT) AS cents, count(p.value) AS n
        FROM priced p JOIN cur_customers c ON p.customer_key = c.customer_key GROUP BY c.gender)
SELECT gender, CAST(total AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN n > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DECIMAL(38,0))
            * 0.000001 AS DECIMAL(38,6)) END AS average_order_value
FROM g
"""


def _top_products_for_gender(spark, root, gender: str, k: int) -> DataFrame:
    star = Star.of(spark, root)
    per = customer_revenue(star, ("product_name",))
    customers = star.customers(["gender"]).where(F.col("gender") == F.lit(gender))
    joined = per.join(customers, "customer_key", "left_semi")
    out = joined.groupBy("product_name").agg(F.sum("units").cast("bigint").alias("total_quantity"))
    out = out.withColumn("gender", F.lit(gender))
    return ranked_top(out.select("product_name", "gender", "total_quantity"),
                      measure_then_label("total_quantity", "product_name"), k)


def top_products_female(spark: SparkSession, root: str | Star, k: int = 5) -> DataFrame:
    """Top ``k`` product names by units bought by customers whose gender is 'Female'."""
    return _top_products_for_gender(spark, root, "Female", k)


def top_products_male(spark: SparkSession, root: str | Star, k: int = 5) -> DataFrame:
    """Top ``k`` product names by units bought by customers whose gender is 'Male'."""
    return _top_products_for_gender(spark, root, "Male", k)


def _top_products_for_gender_sql(gender: str) -> str:
    return R.CURRENT_TABLES + f"""
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_name ASC NULLS FIRST) AS INTEGER) AS rank,
       product_name, '{gender}' AS gender, total_quantity
FROM (SELECT p.product_name, CAST(sum(p.quantity) AS BIGINT) AS total_quantity
      FROM priced p JOIN cur_customers c ON p.customer_key = c.customer_key
      WHERE c.gender = '{gender}' GROUP BY p.product_name)
ORDER BY rank LIMIT 5
"""


TOP_PRODUCTS_FEMALE_SQL = _top_products_for_gender_sql("Female")
TOP_PRODUCTS_MALE_SQL = _top_products_for_gender_sql("Male")


def sales_by_geography(spark: SparkSession, root: str | Star) -> DataFrame:
    """Revenue and buying customers by country, state and city with subtotals.

    After the per-customer pre-aggregation each customer is one row with one
    location, so ``buyers`` is a plain count, additive across the rollup; no
    distinct-count expansion is needed.
    """
    star = Star.of(spark, root)
    per = _with_customers(customer_revenue(star), star, ["country", "state", "city"])
    out = per.rollup("country", "state", "city").agg(
        value_sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("buyers"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state")
             .when(F.col("gid") == 3, "country").otherwise("total"))
    return out.select(level.alias("level"), "country", "state", "city", "total_revenue", "buyers")


SALES_BY_GEOGRAPHY_SQL = R.CURRENT_TABLES + """
, j AS (SELECT c.country, c.state, c.city, p.value, p.customer_key
        FROM priced p JOIN cur_customers c ON p.customer_key = c.customer_key)
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, state, city, CAST(sum(value) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT customer_key) AS buyers
FROM j GROUP BY ROLLUP (country, state, city)
"""


def top_cities_per_country(spark: SparkSession, root: str | Star, k: int = 3) -> DataFrame:
    """The ``k`` cities with the highest revenue within each customer country."""
    star = Star.of(spark, root)
    per = _with_customers(customer_revenue(star), star, ["country", "city"])
    by_city = per.groupBy("country", "city").agg(value_sum("revenue").alias("total_revenue"))
    top = ranked_top_per_group(by_city, ["country"], measure_then_label("total_revenue", "city"), k)
    return top.select("country", "rank", "city", "total_revenue")


TOP_CITIES_PER_COUNTRY_SQL = R.CURRENT_TABLES + """
, g AS (SELECT c.country, c.city, CAST(sum(p.value) AS DECIMAL(38,2)) AS total_revenue
        FROM priced p JOIN cur_customers c ON p.customer_key = c.customer_key GROUP BY c.country, c.city)
SELECT country, rank, city, total_revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank
  FROM g) WHERE rank <= 3
"""


def revenue_by_age_band(spark: SparkSession, root: str | Star, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, units and buying customers per ten-year age band."""
    star = Star.of(spark, root)
    per = _with_customers(customer_revenue(star), star, ["birthday"])
    band = (F.floor(age_in_years("birthday", as_of) / 10) * 10).cast("int")
    per = per.withColumn("age_band", band)
    return per.groupBy("age_band").agg(
        F.sum("units").cast("bigint").alias("units"),
        value_sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("buyers"))


REVENUE_BY_AGE_BAND_SQL = R.CURRENT_TABLES + f"""
, j AS (SELECT CAST(floor({R.age(R.mdy('c.birthday'))} / 10) * 10 AS INTEGER) AS age_band,
               p.quantity, p.value, p.customer_key
        FROM priced p JOIN cur_customers c ON p.customer_key = c.customer_key)
SELECT age_band, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(value) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT customer_key) AS buyers
FROM j GROUP BY age_band
"""


def customers_by_age(spark: SparkSession, root: str | Star, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Number of current customers per whole 365-day year of age, youngest first."""
    star = Star.of(spark, root)
    ages = star.customers(["birthday"]).select(age_in_years("birthday", as_of).alias("age"))
    out = ages.groupBy("age").agg(F.count(F.lit(1)).alias("customer_count"))
    return out.orderBy(F.asc_nulls_first("age"))


CUSTOMERS_BY_AGE_SQL = R.CURRENT_TABLES + f"""
SELECT {R.age(R.mdy('birthday'))} AS age, count(*) AS customer_count
FROM cur_customers GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def total_customers(spark: SparkSession, root: str | Star) -> DataFrame:
    """Exact number of distinct customer keys on file."""
    star = Star.of(spark, root)
    return star.current("shoppers", []).agg(F.count(F.lit(1)).alias("total_customers"))


TOTAL_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_key) AS total_customers FROM shoppers"


def customer_purchase_summary(spark: SparkSession, root: str | Star) -> DataFrame:
    """Per customer on current lines: lines, orders, units, revenue, first and last order."""
    star = Star.of(spark, root)
    priced = star.priced_lines(["customer_key", "order_date"], how="left")
    return (priced.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_distinct("order_number").alias("orders"),
                F.sum("quantity").cast("bigint").alias("units"),
                value_sum("value").alias("revenue"),
                F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order")))


CUSTOMER_PURCHASE_SUMMARY_SQL = R.CURRENT_TABLES + f"""
SELECT l.customer_key, count(*) AS lines, count(DISTINCT l.order_number) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.quantity * p.price) AS DECIMAL(38,2)) AS revenue,
       min({R.mdy('l.order_date')}) AS first_order, max({R.mdy('l.order_date')}) AS last_order
FROM cur_lines l LEFT JOIN cur_products p ON l.product_key = p.product_key
WHERE l.customer_key IS NOT NULL GROUP BY l.customer_key
"""


# ---------------------------------------------------------------------------
# Line-level reports

def orders_by_month(spark: SparkSession, root: str | Star) -> DataFrame:
    """Current order lines per order month (no gap filling), in month order."""
    star = Star.of(spark, root)
    months = star.lines(["order_date"]).select(month_label("order_date").alias("order_month"))
    out = months.groupBy("order_month").agg(F.count(F.lit(1)).alias("order_count"))
    return out.orderBy(F.asc_nulls_first("order_month"))


ORDERS_BY_MONTH_SQL = R.CURRENT_TABLES + f"""
SELECT strftime({R.mdy('order_date')}, '%Y-%m') AS order_month, count(*) AS order_count
FROM cur_lines GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def revenue_in_order_currency(spark: SparkSession, root: str | Star) -> DataFrame:
    """Revenue per order currency, in US dollars and converted at each line's
    order-date rate (rates keyed by date and currency, last row winning)."""
    from tillroll.plans.warehouse import clean_fx_rates
    star = Star.of(spark, root)
    priced = star.priced_lines(["order_date", "currency_code"])
    rates = clean_fx_rates(spark, root).select(
        F.col("rate_date").alias("order_date"), F.col("currency").alias("currency_code"), "exchange")
    joined = priced.join(rates, ["order_date", "currency_code"], "left")
    local = F.col("value") * F.col("exchange")
    return joined.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("lines"),
        value_sum("value").alias("revenue_usd"),
        F.round(F.sum(local), 2).cast("decimal(38,2)").alias("revenue_local"),
        F.count_if(local.isNull()).alias("unconverted"))


REVENUE_IN_ORDER_CURRENCY_SQL = R.CURRENT_TABLES + f"""
, rates AS (SELECT d AS rate_date, currency, CAST(exchange AS DECIMAL(10,4)) AS exchange FROM (
    SELECT *, {R.layouts('rate_date')} AS d FROM fx_rates) WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d, currency ORDER BY {R.ARRIVAL_DESC}) = 1)
, j AS (SELECT p.currency_code, p.value, p.value * r.exchange AS local
        FROM priced p LEFT JOIN rates r ON {R.mdy('p.order_date')} = r.rate_date AND p.currency_code = r.currency)
SELECT currency_code, count(*) AS lines, CAST(sum(value) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(round(sum(local), 2) AS DECIMAL(38,2)) AS revenue_local,
       count(*) FILTER (WHERE local IS NULL) AS unconverted
FROM j GROUP BY currency_code
"""


def late_arrivals_by_month(spark: SparkSession, root: str | Star, late_after: int = 7) -> DataFrame:
    """Per order month: current lines, lines exported more than ``late_after``
    days after the order date, and the longest delay in days."""
    star = Star.of(spark, root)
    lines = star.lines(["order_date", "exported_at"]).where(F.col("order_date").isNotNull())
    delay = F.datediff(F.to_date("exported_at"), F.col("order_date"))
    lines = lines.select(month_label("order_date").alias("order_month"), delay.alias("d"))
    return lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("d") > late_after).alias("late_lines"),
        F.max("d").cast("int").alias("max_delay_days"))


LATE_ARRIVALS_BY_MONTH_SQL = R.CURRENT_TABLES + f"""
, l AS (SELECT {R.mdy('order_date')} AS od, CAST(exported_at AS DATE) AS ed FROM cur_lines)
SELECT strftime(od, '%Y-%m') AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE ed - od > 7) AS late_lines, CAST(max(ed - od) AS INTEGER) AS max_delay_days
FROM l WHERE od IS NOT NULL GROUP BY 1
"""


def top_cities_for_large_inputs(spark: SparkSession, root: str | Star, k: int = 10) -> DataFrame:
    """Top ``k`` customer cities by revenue for very large inputs, as double.

    The exact plan already scales: lines collapse to one row per customer
    map-side and then to one row per city, so the result meets any
    approximation bound without a sketch.
    """
    top = top_cities(spark, root, k)
    return top.select("rank", "city", F.col("total_sales").cast("double").alias("total_sales"))
