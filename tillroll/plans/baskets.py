"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on_skewed_key
from tillroll.operators.topk import measure_then_label, ranked_top
from tillroll.plans import declarative_sql as R
from tillroll.plans.star import Star

#: How many of the most common names are paired first.
COMMON_NAMES = 50


def count_pairs(baskets: DataFrame) -> DataFrame:
    """In how many orders each two different names occur. ``baskets`` has an order's names once each."""
    first, second = (baskets.select("order_number", F.col("product_name").alias(c)) for c in ("product_a", "product_b"))
    return (first.join(second, "order_number").where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))


def top_pairs(baskets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pairs of names that share the most orders, counted exactly.

    A pair occurs in no more orders than the rarer of its names. So the most
    common names are paired first; what the last of their ``k`` best pairs
    reaches is the least that a name needs to be in a better one, and rarer
    names are left out before all others are paired.
    """
    names = baskets.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    common = names.orderBy(F.desc("n"), "product_name").limit(COMMON_NAMES)
    best = count_pairs(baskets.join(F.broadcast(common), "product_name", "left_semi")).orderBy(F.desc("orders")).limit(k)
    least = best.agg(F.when(F.count(F.lit(1)) == k, F.min("orders")).otherwise(1).alias("least")).scalar()
    kept = join_on_skewed_key(baskets, names.where(F.col("n") >= least), "product_name", "left_semi")
    return ranked_top(count_pairs(kept), measure_then_label("orders", ["product_a", "product_b"]), k)


def product_pairs_in_orders(spark: SparkSession, root: str | Star) -> DataFrame:
    """The twenty pairs of product names most often bought together in one order."""
    star = Star.of(spark, root)
    lines = star.lines(["order_number", "product_key"])
    named = join_on_skewed_key(lines, star.products(["product_name"]), "product_key")
    return top_pairs(named.where("product_name is not null").select("order_number", "product_name").distinct())


PRODUCT_PAIRS_IN_ORDERS_SQL = R.CURRENT_TABLES + """,
baskets AS (SELECT DISTINCT order_number, product_name FROM priced WHERE product_name IS NOT NULL),
pairs AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product_name < b.product_name
          GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY orders DESC, product_a, product_b) AS rank, product_a, product_b, orders
FROM pairs QUALIFY rank <= 20
"""
