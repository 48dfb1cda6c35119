"""Day-split order numbering and previous purchase dates equal the plain windows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.functions import local_date
from martlet.operators import sales as L
from tests.builders import order, orders_df


def made_up_orders(spark):
    """Orders of a hot NULL user over many days, a few regular users, repeats and ties."""
    rng = random.Random(9)
    rows = []
    base = dt.datetime(2024, 1, 1, 0, 0)
    for i in range(400):
        user = rng.choice([None, None, None, "u1", "u2", "u3"])
        created = base + dt.timedelta(hours=rng.randrange(0, 24 * 20), minutes=rng.choice([0, 0, 30]))
        lines = "[" + ",".join(
            f'{{"product_id": "{rng.choice(["p1", "p2", "p3"])}", "quantity": 1}}' for _ in range(rng.randrange(0, 3))
        ) + "]"
        rows.append(order(f"o{i:04d}", user, created, lines=lines))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return orders_df(spark, rows)


def test_order_numbers_equal_one_window_per_user(spark):
    delivered = L.delivered_orders(made_up_orders(spark))
    w = Window.partitionBy("user_id").orderBy("created_at", "_id")
    plain = delivered.select(
        F.col("_id").alias("order_id"), "user_id", "order_num", "created_at",
        F.row_number().over(w).cast("int").alias("number_order"),
    )
    assert Counter(L.delivered_order_sequence(delivered).collect()) == Counter(plain.collect())


def test_previous_purchase_dates_equal_one_window_per_user_and_product(spark):
    lines = L.order_lines(L.delivered_orders(made_up_orders(spark)))
    w = Window.partitionBy("user_id", "product_id").orderBy("created_at", "order_id", "pos")
    plain = lines.withColumn("date", local_date("created_at", "Asia/Dubai")).withColumn(
        "preceding_date_purchase", F.lag("date").over(w)
    )
    got = L.previous_product_purchase(lines)
    assert got.columns == plain.columns
    assert Counter(got.collect()) == Counter(plain.collect())
