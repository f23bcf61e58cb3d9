"""Marketing and planning views: customer segments and a units forecast."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import month_label
from tillroll.operators.joins import join_on_skewed_key
from tillroll.plans import declarative_sql as R
from tillroll.plans.star import Star, value_sum

QUINTILES = [0.2, 0.4, 0.6, 0.8]
#: The account under which guests check out.
GUEST_KEYS = (1_000_000,)


def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1-5 score of a value against four quintile cut points."""
    above = sum((value > cuts[i]).cast("int") for i in range(4))
    return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)


def customer_segments(spark: SparkSession, root: str, as_of: _dt.date | None = None,
                      guest_keys: tuple[int, ...] = GUEST_KEYS) -> DataFrame:
    """Recency, frequency and spend segments of buying customers.

    Accounts that many people share (``guest_keys``) are no customer and left out.

    Per known customer with current lines: days since the last order (as of
    ``as_of``, default the day after the latest order), distinct orders and
    revenue. Each measure is scored 1-5 against quintile cut points taken
    from a bounded quantile sketch, so no global sort or single-task ranking
    is needed; segments follow the usual recency/frequency grid.

    Output: customer_key, recency_days, orders, revenue, r_score, f_score,
    m_score, segment.
    """
    star = Star(spark, root)
    lines = star.priced_lines(["customer_key", "order_date"])
    known = star.customers([]).select("customer_key")
    per = (lines.where(F.col("customer_key").isNotNull() & ~F.col("customer_key").isin(*guest_keys))
           .groupBy("customer_key").agg(
               F.max("order_date").alias("last_order"),
               F.count_distinct("order_number").alias("orders"),
               F.coalesce(value_sum("value"), F.lit(0).cast("decimal(38,2)")).alias("revenue"))
           .join(known, "customer_key", "left_semi"))
    if as_of is None:
        ref = F.date_add(per.select(F.max("last_order")).scalar(), 1)
    else:
        ref = F.lit(as_of)
    per = per.withColumn("recency_days", F.datediff(ref, F.col("last_order")))
    cuts = per.select(F.struct(
        F.percentile_approx("recency_days", QUINTILES, 10000).alias("r"),
        F.percentile_approx("orders", QUINTILES, 10000).alias("f"),
        F.percentile_approx(F.col("revenue").cast("double"), QUINTILES, 10000).alias("m"))).scalar()
    scored = per.select(
        "customer_key", "recency_days", "orders", "revenue",
        _score(F.col("recency_days"), cuts["r"], higher_is_better=False).alias("r_score"),
        _score(F.col("orders"), cuts["f"]).alias("f_score"),
        _score(F.col("revenue").cast("double"), cuts["m"]).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
               .when((r >= 3) & (f >= 4), "loyal")
               .when((r >= 4) & (f <= 2), "new")
               .when((r <= 2) & (f >= 4), "cannot_lose")
               .when((r <= 2) & (f >= 3), "at_risk")
               .when((r <= 2) & (f <= 2), "hibernating")
               .otherwise("needs_attention"))
    return scored.withColumn("segment", segment)


def monthly_units_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Units per category for the next ``horizon`` months, from every month on record.

    Months without sales count as 0. A calendar month's factor is its mean
    ratio of units to a least-squares trend, so the trend counts only once: a
    steady rise goes on, and a season repeats. Forecasts are never negative.

    Output: category, month ('yyyy-MM'), months_ahead, forecast_units, trend_units.
    """
    star = Star(spark, root)
    lines = star.lines(["product_key", "quantity", "order_date"]).where(F.col("order_date").isNotNull())
    sold = (lines.groupBy("product_key", F.trunc("order_date", "month").alias("m"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    monthly = (sold.join(star.products(["category"]), "product_key")
               .groupBy("category", "m").agg(F.sum("units").alias("units")))
    return forecast_months(monthly, horizon)


def forecast_months(monthly: DataFrame, horizon: int) -> DataFrame:
    """Forecast from one row per ``category`` and first day of month ``m`` with its ``units``."""
    span = monthly.select(F.struct(F.min("m").alias("first"), F.max("m").alias("last"))).scalar()
    first, last = span["first"], span["last"]
    calendar = monthly.select("category").distinct().select(
        "category", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    hist = (calendar.join(monthly, ["category", "m"], "left")
            .select("category", F.month("m").alias("moy"), F.coalesce("units", F.lit(0)).cast("double").alias("units"),
                    F.months_between("m", first).cast("int").alias("t")))
    # A single month has no slope; it goes on as it is.
    fit = hist.groupBy("category").agg(
        F.coalesce(F.regr_slope("units", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("units", "t"), F.avg("units")).alias("intercept"), F.max("t").alias("end"))
    trend = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("t"))
    season = (hist.join(fit, "category").groupBy("category", "moy")
              .agg(F.try_divide(F.sum("units"), F.sum(trend)).alias("factor")))
    future = (fit.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
              .withColumn("t", F.col("end") + F.col("months_ahead"))
              .select("category", "months_ahead", F.add_months(last, F.col("months_ahead")).alias("m"),
                      trend.alias("trend_units"))
              .withColumn("moy", F.month("m")))
    return future.join(season, ["category", "moy"], "left").select(
        "category", month_label("m").alias("month"), "months_ahead",
        F.round(F.col("trend_units") * F.coalesce("factor", F.lit(1.0)), 2).alias("forecast_units"),
        F.round("trend_units", 2).alias("trend_units"))


def product_abc_classes(spark: SparkSession, root: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Revenue and profit of every catalog product, and its class.

    Products in order of revenue are class A until they make ``a_share`` of the
    total, then B until ``b_share``, then C; products without revenue are C.
    """
    star = Star(spark, root)
    sold = star.lines(["product_key", "quantity"]).groupBy("product_key").agg(F.sum("quantity").alias("units"))
    zero = F.lit(0).cast("decimal(38,2)")
    products = star.products(["product_name", "price", "cost"]).join(sold, "product_key", "left").select(
        "product_key", "product_name", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce((F.col("units") * F.col("price")).cast("decimal(38,2)"), zero).alias("revenue"),
        F.coalesce((F.col("units") * (F.col("price") - F.col("cost"))).cast("decimal(38,2)"), zero).alias("profit"))
    # The catalog is short beside the lines, which are summed up by now.
    order = Window.orderBy(F.desc("revenue"), "product_key")
    before = F.coalesce(F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, -1)), zero)
    total, sells = F.sum("revenue").over(Window.partitionBy()), F.col("revenue") > 0
    ranked = (products.withColumn("revenue_rank", F.row_number().over(order).cast("bigint"))
              .withColumn("before", before).withColumn("total", total))
    return ranked.select(
        "product_key", "product_name", "units", "revenue", "profit", "revenue_rank",
        F.when(sells & (F.col("before") < F.col("total") * F.lit(a_share).cast("decimal(4,3)")), "A")
        .when(sells & (F.col("before") < F.col("total") * F.lit(b_share).cast("decimal(4,3)")), "B")
        .otherwise("C").alias("abc_class"))


PRODUCT_ABC_CLASSES_SQL = R.CURRENT_TABLES + f"""
, sold AS (
  SELECT p.product_key, p.product_name, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(l.quantity * p.price), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(sum(l.quantity * (p.price - {R.money('p.unit_cost_usd')})), 0) AS DECIMAL(38,2)) AS profit
  FROM cur_products p LEFT JOIN cur_lines l ON l.product_key = p.product_key GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_key) AS revenue_rank, sum(revenue) OVER () AS total,
         sum(revenue) OVER (ORDER BY revenue DESC, product_key) - revenue AS earlier FROM sold)
SELECT product_key, product_name, units, revenue, profit, revenue_rank,
       CASE WHEN revenue > 0 AND earlier < 0.8 * total THEN 'A'
            WHEN revenue > 0 AND earlier < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def customer_retention(spark: SparkSession, root: str, guest_keys: tuple[int, ...] = GUEST_KEYS) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much.

    Months without buyers are listed too. Accounts that many people share are
    left out.
    """
    lines = Star(spark, root).priced_lines(["customer_key", "order_date"], how="left").where(
        F.col("order_date").isNotNull() & F.col("customer_key").isNotNull() & ~F.col("customer_key").isin(*guest_keys))
    monthly = (lines.groupBy("customer_key", F.trunc("order_date", "month").alias("m"))
               .agg(value_sum("value").alias("revenue")))
    first = F.min("m").over(Window.partitionBy("customer_key"))
    active = (monthly.withColumn("cohort", first).groupBy("cohort", "m")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    last = monthly.select(F.max("m")).scalar()
    months = active.where("m = cohort").select(
        "cohort", F.col("active_customers").alias("cohort_size"),
        F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    buyers = F.coalesce("active_customers", F.lit(0))
    return months.join(active, ["cohort", "m"], "left").select(
        month_label("cohort").alias("cohort_month"), F.months_between("m", "cohort").cast("int").alias("months_since"),
        "cohort_size", buyers.alias("active_customers"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        (buyers / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_SQL = R.CURRENT_TABLES + f"""
, bought AS (
  SELECT l.customer_key, date_trunc('month', {R.mdy('l.order_date')}) AS m, sum(l.quantity * p.price) AS revenue
  FROM cur_lines l LEFT JOIN cur_products p ON l.product_key = p.product_key
  WHERE l.customer_key <> 1000000 AND {R.mdy('l.order_date')} IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT customer_key, min(m) AS cohort FROM bought GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
months AS (
  SELECT cohort, cohort_size, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(m) FROM bought)))) AS since
  FROM sizes),
active AS (
  SELECT cohort, date_diff('month', cohort, m) AS since, count(*) AS customers, sum(revenue) AS revenue
  FROM bought JOIN cohorts USING (customer_key) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(since AS INTEGER) AS months_since, cohort_size,
       coalesce(customers, 0) AS active_customers, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       coalesce(customers, 0) / cohort_size AS retention
FROM months LEFT JOIN active USING (cohort, since)
"""


def product_recommendations(spark: SparkSession, root: str, before: _dt.date | None = None, offers: int = 5,
                            guest_keys: tuple[int, ...] = GUEST_KEYS) -> DataFrame:
    """The ``offers`` most purchased products that each buying customer hasn't bought yet.

    ``before`` leaves out purchases from that date on, to measure offers by
    what customers bought later. Accounts that many people share get none.
    A customer with n products finds the offers among the first n +
    ``offers`` places of the sales ranking, so customers and products are
    never paired with each other.
    """
    star = Star(spark, root)
    lines = star.lines(["customer_key", "product_key", *(["order_date"] if before else [])]).where(
        ~F.col("customer_key").isin(*guest_keys))
    if before:
        lines = lines.where(F.col("order_date") < F.lit(before))
    bought = (lines.groupBy("customer_key", "product_key").agg(F.count(F.lit(1)).alias("n"))
              .join(star.customers([]).select("customer_key"), "customer_key", "left_semi"))
    sold = bought.groupBy("product_key").agg(F.sum("n").alias("n"))
    # The catalog is short beside the lines, which are counted by now.
    places = star.products([]).select("product_key").join(sold, "product_key", "left").select(
        "product_key", F.row_number().over(Window.orderBy(F.desc_nulls_last("n"), "product_key")).alias("place"))
    own = (join_on_skewed_key(bought, places, "product_key").groupBy("customer_key")
           .agg(F.collect_set("place").alias("own")))
    free = F.array_except(F.sequence(F.lit(1), F.size("own") + offers), F.col("own"))
    offered = own.select("customer_key", F.posexplode(F.slice(free, 1, offers)).alias("i", "place"))
    return join_on_skewed_key(offered, places, "place").select(
        "customer_key", (F.col("i") + 1).alias("rank"), "product_key")


PRODUCT_RECOMMENDATIONS_SQL = R.CURRENT_TABLES + """
, bought AS (
  SELECT customer_key, product_key, count(*) AS n FROM cur_lines
  WHERE customer_key <> 1000000 AND customer_key IN (SELECT customer_key FROM cur_customers)
    AND product_key IN (SELECT product_key FROM cur_products) GROUP BY ALL),
sold AS (
  SELECT p.product_key, coalesce(sum(n), 0) AS n FROM cur_products p LEFT JOIN bought b ON b.product_key = p.product_key
  GROUP BY ALL),
buyers AS (SELECT DISTINCT customer_key FROM bought)
SELECT customer_key, CAST(row_number() OVER (PARTITION BY customer_key ORDER BY sold.n DESC, product_key) AS INTEGER) AS rank,
       product_key
FROM buyers CROSS JOIN sold ANTI JOIN bought USING (customer_key, product_key)
QUALIFY rank <= 5
"""
