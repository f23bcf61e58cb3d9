"""How revenue has changed since a month's books were closed.

A row of a feed holds until the next row of its key arrives. So each row alone
tells whether it was the one that counted when its month closed, and no past
state has to be built as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import money_lenient, month_label, parse_mdy
from tillroll.operators.current import latest_per_key
from tillroll.plans import declarative_sql as R
from tillroll.sources.feeds import FEED_KEYS, read_feed

#: Later than any export; what holds then holds now.
NOW = "date '9999-12-31'"


def _states(spark: SparkSession, root: str, feed: str, columns: Sequence[str]) -> DataFrame:
    """Each key's row after each of its exports, with the time it held: after ``since``, up to ``until``.

    ``first_seen`` is when the key was first exported. Copies of a row are one
    state, so a key has no more states than exports that name it.
    """
    keys = FEED_KEYS[feed]
    rows = latest_per_key(read_feed(spark, root, feed), [*keys, "exported_at"], columns, ("src_file", "src_row"))
    of_key = Window.partitionBy(*keys)
    return rows.withColumns({
        "until": F.lead("exported_at").over(of_key.orderBy("exported_at")),
        "first_seen": F.min("exported_at").over(of_key)}).withColumnRenamed("exported_at", "since")


def _holds(moment: Column) -> Column:
    return (F.col("since") < moment) & (F.col("until").isNull() | (F.col("until") >= moment))


def revenue_restatements(spark: SparkSession, root: str, close_days: int = 7) -> DataFrame:
    """Each month's revenue at its close and now, and what late and changed rows add.

    A month closes at the end of day ``close_days`` of the following month.
    Late revenue comes from lines first exported after that; all other change
    comes from corrected lines and prices.
    """
    lines = (_states(spark, root, "order_lines", ["product_key", "quantity", "order_date"])
             .withColumn("day", parse_mdy("order_date")).where("day is not null")
             .withColumn("closes", F.date_add(F.add_months(F.trunc("day", "MM"), 1), close_days))
             .withColumn("moment", F.explode(F.array("closes", F.expr(NOW)))).where(_holds(F.col("moment"))))
    # Units are added up first, so that few rows meet the prices.
    units = lines.groupBy("product_key", month_label("day").alias("order_month"), "moment").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.when(F.col("first_seen") >= F.col("closes"), F.col("quantity"))).alias("late_units"))
    prices = _states(spark, root, "product_catalog", ["unit_price_usd"]).withColumn("price", money_lenient("unit_price_usd"))
    now = F.col("moment") == F.expr(NOW)
    sums = units.join(prices, "product_key").where(_holds(F.col("moment"))).groupBy("order_month").agg(*(
        F.coalesce(F.sum(F.when(when, F.col(n) * F.col("price"))), F.lit(0)).cast("decimal(38,2)").alias(name)
        for name, when, n in (("revenue_at_close", ~now, "units"), ("late_revenue", now, "late_units"),
                              ("revenue", now, "units"))))
    changed = (F.col("revenue") - F.col("revenue_at_close") - F.col("late_revenue")).cast("decimal(38,2)")
    return sums.select("order_month", "revenue_at_close", "late_revenue", changed.alias("changed_revenue"), "revenue")


def _state_at_close(feed: str, keys: str) -> str:
    order = ", ".join(f"t.{c}" for c in R.ARRIVAL_DESC.split(", "))
    return (f"SELECT m, closes, t.* FROM months JOIN {feed} t ON t.exported_at < closes "
            f"QUALIFY row_number() OVER (PARTITION BY m, {keys} ORDER BY {order}) = 1")


REVENUE_RESTATEMENTS_SQL = R.CURRENT_TABLES + f""",
months AS (SELECT DISTINCT strftime(day, '%Y-%m') AS m, date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS closes
           FROM (SELECT {R.mdy('order_date')} AS day FROM order_lines) WHERE day IS NOT NULL),
old_lines AS ({_state_at_close('order_lines', 'order_number, line_item')}),
old_products AS ({_state_at_close('product_catalog', 'product_key')}),
old AS (SELECT l.m, sum(l.quantity * {R.money('p.unit_price_usd')}) AS value
        FROM old_lines l JOIN old_products p ON l.m = p.m AND l.product_key = p.product_key
        WHERE strftime({R.mdy('l.order_date')}, '%Y-%m') = l.m GROUP BY 1),
seen AS (SELECT order_number, line_item, min(exported_at) AS first_seen FROM order_lines GROUP BY 1, 2),
new AS (SELECT m, sum(value) AS value, sum(value) FILTER (first_seen >= closes) AS late
        FROM priced JOIN seen USING (order_number, line_item) JOIN months ON strftime({R.mdy('order_date')}, '%Y-%m') = m
        GROUP BY 1),
sums AS (SELECT m, coalesce(old.value, 0) AS at_close, coalesce(late, 0) AS late, coalesce(new.value, 0) AS value
         FROM old FULL JOIN new USING (m))
SELECT m AS order_month, at_close AS revenue_at_close, late AS late_revenue, value - at_close - late AS changed_revenue,
       value AS revenue
FROM sums
"""
