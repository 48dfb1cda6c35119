"""Buyers over time: weekly retention, products bought together, and the chance of another order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import local_date, week_start
from martlet.operators.funnel import order_promo_flags
from martlet.operators.sales import delivered_orders, order_lines
from martlet.sources import materialize

PERIOD_DAYS = 28
PERIODS = 6  # past periods that the score learns from
FEATURES = ("recency", "orders", "recent", "rhythm", "tenure", "habit")


def buyer_retention_cohorts(delivered: DataFrame, tz: str) -> DataFrame:
    """Buyers, orders and spend of each weekly cohort in the weeks after its first delivered order.

    ``delivered`` holds delivered order rows. A cohort's buyers all have an order in week 0, so its size is that week's count.
    """
    week = week_start(local_date("created_at", tz), "sunday")
    rows = delivered.where(F.col("user_id").isNotNull()).groupBy("user_id", week.alias("week"), "_id").agg(F.sum("total").alias("total"))
    cohorts = rows.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    since = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    weeks = rows.join(cohorts, "user_id").groupBy("cohort_week", since.alias("week_n")).agg(
        F.count_distinct("user_id").alias("buyers"), F.count_distinct("_id").alias("orders"), F.sum("total").cast("decimal(28,2)").alias("spend")
    )
    size = F.max(F.when(F.col("week_n") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    weeks = weeks.withColumn("cohort_buyers", size)
    return weeks.select("cohort_week", "week_n", "cohort_buyers", "buyers", "orders", "spend", (F.col("buyers") / F.col("cohort_buyers")).alias("retention"))


def product_affinity(lines: DataFrame) -> DataFrame:
    """Pairs of products bought in one order, with confidence in both directions and lift.

    ``lines`` has ``order_id`` and ``product_id``. Orders meet themselves in a sort-merge join on the order, with each pair once; adaptive
    execution splits the rows of a very large order over tasks. The join is named because the size of lines parsed from text is
    underestimated: Spark would send all of them through the driver to every executor.
    """
    items = materialize(lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct())
    single = items.groupBy("product_id").agg(F.count("*").alias("n"))
    a, b = (items.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = a.join(b.hint("merge"), "order_id").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    pairs = pairs.join(single.withColumnsRenamed({"product_id": "product_a", "n": "orders_a"}), "product_a")
    pairs = pairs.join(single.withColumnsRenamed({"product_id": "product_b", "n": "orders_b"}), "product_b")
    every = items.select(F.count_distinct("order_id")).scalar()
    both, n_a, n_b = (F.col(c).cast("double") for c in ("orders_both", "orders_a", "orders_b"))
    return pairs.select(
        "product_a", "product_b", "orders_a", "orders_b", "orders_both", (both / n_a).alias("confidence_ab"),
        (both / n_b).alias("confidence_ba"), (both * every / (n_a * n_b)).alias("lift"),
    )


def buyer_history(days: DataFrame, as_of: list[dt.date]) -> DataFrame:
    """What is known of each buyer at the end of each ``as_of`` day, from ``(user_id, day, n)`` with ``n`` orders a day."""
    moments = F.explode(F.array(*[F.lit(d) for d in as_of]))
    past = days.withColumn("as_of", moments).where("day <= as_of")
    age = F.datediff("as_of", "day")
    known = past.groupBy("user_id", "as_of").agg(
        F.min(age).alias("last"), F.max(age).alias("first"), F.sum("n").alias("n"), F.sum(F.when(age < 3 * PERIOD_DAYS, F.col("n")).otherwise(0)).alias("near"),
        F.sum(F.col("n") * F.exp(-age / 30.0)).alias("habit"),
    )
    gap = (F.col("first") - F.col("last") + 14) / F.col("n")  # usual days between orders, two weeks for a single order
    return known.select(
        "user_id", "as_of", F.log1p("last").alias("recency"), F.log("n").alias("orders"), F.log1p("near").alias("recent"),
        F.log((F.col("last") + 1) / gap).alias("rhythm"), F.log1p("first").alias("tenure"), F.col("habit").alias("habit"),
    )


def repurchase_scores(delivered: DataFrame, as_of: dt.date, tz: str) -> DataFrame:
    """Chance that each buyer up to ``as_of`` has a delivered order in the four weeks after it.

    A logistic regression learns from the last ``PERIODS`` four-week periods that had ended by then: what was known before each, and who bought
    in it. Orders after ``as_of`` are never read. Where the past has only buyers, or only non-buyers, their smoothed share is the score of all.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    day = local_date("created_at", tz)
    days = delivered.where(F.col("user_id").isNotNull() & (day <= F.lit(as_of))).groupBy("user_id", day.alias("day")).agg(F.count_distinct("_id").alias("n"))
    ends = [as_of - dt.timedelta(days=PERIOD_DAYS * k) for k in range(1, PERIODS + 1)]
    bought = days.select("user_id", F.explode(F.array(*[F.lit(d) for d in ends])).alias("as_of"), "day")
    bought = bought.where(F.datediff("day", "as_of").between(1, PERIOD_DAYS)).select("user_id", "as_of").distinct().withColumn("again", F.lit(1.0))
    known = buyer_history(days, ends).join(bought, ["user_id", "as_of"], "left").fillna(0.0, ["again"])
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = table.transform(known).select("features", "again").persist()
    rows, buyers = past.agg(F.count("*"), F.coalesce(F.sum("again"), F.lit(0.0))).first()
    now = buyer_history(days, [as_of])
    if 0 < buyers < rows:
        model = LogisticRegression(labelCol="again", regParam=1e-4, maxIter=50).fit(past)
        scored = model.transform(table.transform(now)).select("user_id", vector_to_array("probability")[1].alias("score"))
    else:
        scored = now.select("user_id", F.lit((buyers + 1) / (rows + 2)).alias("score"))
    past.unpersist()
    return scored


def welcome_offer_payback(
    orders: DataFrame, product_id: Column | str, first: dt.date, last: dt.date, tz: str, hours: int = 1440
) -> DataFrame:
    """What buyers bring in the ``hours`` after their first delivered order, by whether it held the welcome offer.

    Counts buyers whose first delivered order (the smallest id at ties) is from ``first`` to ``last``. Repeated order lines
    count once, and lines without a price, cost or quantity add nothing to the sums that need it.
    """
    delivered = delivered_orders(orders).where("user_id is not null and created_at is not null")
    starts = delivered.groupBy(F.col("user_id").alias("buyer")).agg(F.min(F.struct("created_at", "_id")).alias("start"))
    starts = starts.where(local_date("start.created_at", tz).between(F.lit(first), F.lit(last)))
    offers = order_promo_flags(orders, product_id).where("wp_success_flg = '1'").select(F.col("order_id").alias("offer")).distinct()
    starts = starts.join(offers, F.col("start._id") == F.col("offer"), "left")
    starts = starts.select("buyer", F.col("start.created_at").alias("since"), F.col("offer").isNotNull().alias("with_offer"))
    until = F.col("since") + F.make_dt_interval(hours=F.lit(hours))
    bought = delivered.join(starts, (F.col("user_id") == F.col("buyer")) & F.col("created_at").between(F.col("since"), until))
    lines = order_lines(bought.select(*orders.columns)).distinct()
    revenue = F.col("price_per_unit") * F.col("quantity")
    margin = (F.col("price_per_unit") - F.col("cost_price")) * F.col("quantity")
    each = lines.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.coalesce(revenue, F.lit(0.0))).alias("revenue"),
        F.sum(F.coalesce(margin, F.lit(0.0))).alias("margin"),
    )
    found = each.join(starts, F.col("user_id") == F.col("buyer")).groupBy("with_offer").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("returning_buyers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
    )
    return found.select(
        "with_offer", "buyers", "returning_buyers", (F.col("returning_buyers") / F.col("buyers")).alias("returning_share"),
        "orders", "revenue", "margin", (F.col("margin") / F.col("buyers")).alias("margin_per_buyer"),
    )
