"""Sales fact table of delivered order lines.

Orders are replicated documents whose lines are a JSON array held as text.
Each line becomes a row with typed price, quantity and cost; rows are
enriched with the local calendar, the order's position among the user's
delivered orders, the date the user last bought the same product, the SKU
and the product's categories (a product in ``k`` subcategories repeats its
line ``k`` times at full revenue).

Dimension tables (locations, products, categories) are joined without
broadcast hints: Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise, and adaptive execution re-plans from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import local_date, local_datetime, parse_json_or_null, week_start
from martlet.functions.json import field, json_scalar_text
from martlet.operators.windows import null_safe_join, position_in_order

DELIVERED = "delivered"
LINE_COLUMNS = (
    "order_id",
    "order_num",
    "user_id",
    "location_id",
    "created_at",
    "promo",
    "pos",
    "product_id",
    "price_per_unit",
    "quantity",
    "cost_price",
    "sale",
    "source",
)
SALES_MART_COLUMNS = (
    "order_id",
    "created_at",
    "date",
    "week",
    "prev_week",
    "number_order",
    "first_sku_week",
    "sku",
    "order_num",
    "user_id",
    "sub_category",
    "category",
    "location_code",
    "pseudo_price_per_unit",
    "quantity",
    "total_pseudo_price_per_unit",
    "cost_price",
    "total_cost_price_per_unit",
    "preceding_date_purchase",
    "repeat_purchase_flg",
    "pseudo_margin",
    "sale_flg",
    "promo",
    "promo_flg",
    "source",
)
# Money is summed as decimals so totals do not depend on row order.
MONEY = "decimal(38,6)"


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose state is exactly ``delivered`` (repeats kept)."""
    return orders.where(F.col("state") == DELIVERED)


def line_array(text: F.Column | str) -> F.Column:
    """The JSON array in ``text`` as ``array<variant>``; NULL when NULL, invalid or not an array."""
    return F.try_variant_get(parse_json_or_null(text), "$", "array<variant>")


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per JSON line of each order, ``pos`` counting from 0.

    An order whose list is NULL, empty or not a valid JSON array keeps one
    row with NULL ``pos`` and line fields. ``price_per_unit`` may be a number
    or numeric text; ``sale`` is the text of a JSON scalar and NULL when absent,
    null, an object or an array.
    """
    exploded = orders.select(
        F.col("_id").alias("order_id"),
        "order_num",
        "user_id",
        "location_id",
        "created_at",
        "promo",
        F.posexplode_outer(line_array("line_items")).alias("pos", "_line"),
    )
    line = F.col("_line")
    return exploded.select(
        "order_id",
        "order_num",
        "user_id",
        "location_id",
        "created_at",
        "promo",
        "pos",
        json_scalar_text(field(line, "product_id")).alias("product_id"),
        F.try_variant_get(line, "$.price_per_unit", "double").alias("price_per_unit"),
        F.try_variant_get(line, "$.quantity", "bigint").alias("quantity"),
        F.try_variant_get(line, "$.cost_price", "double").alias("cost_price"),
        json_scalar_text(field(line, "sale")).alias("sale"),
        json_scalar_text(field(line, "source")).alias("source"),
    )


def previous_product_purchase(lines: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """Adds ``date`` (local) and the date of the user's previous line of the same product.

    Lines are ordered by ``created_at``, then ``order_id``, then ``pos``; NULL
    user or product values form groups of their own.

    The local date never decreases along that order, so the previous line's
    date is the line's own date unless the line is the first of its
    ``(user, product, date)``; a first line takes the key's previous purchase
    day. Both steps are partitioned by day or run over one row per key and
    day, so a user with a very large share of the lines (the NULL user, say)
    is spread over many tasks.
    """
    keys = ["user_id", "product_id"]
    dated = lines.withColumn("date", local_date("created_at", tz))
    in_day = Window.partitionBy(*keys, "date").orderBy("created_at", "order_id", "pos")
    days = dated.select(*keys, "date").distinct()
    previous_day = days.select(
        *keys, "date", F.lag("date").over(Window.partitionBy(*keys).orderBy("date")).alias("_prev_day")
    )
    flagged = dated.withColumn("_first", F.row_number().over(in_day) == 1)
    return null_safe_join(flagged, previous_day, [*keys, "date"]).select(
        *lines.columns,
        "date",
        F.when(F.col("_first"), F.col("_prev_day")).otherwise(F.col("date")).alias("preceding_date_purchase"),
    )


def delivered_order_sequence(delivered: DataFrame) -> DataFrame:
    """1-based position of each delivered order row among its user's, by time then id.

    Numbered per user and UTC day of ``created_at`` and shifted by the user's
    earlier days, so a user holding many orders (NULL is one user) is not
    numbered in a single task.
    """
    day = F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).alias("_day")
    numbered = position_in_order(
        delivered.select("_id", "user_id", "order_num", "created_at", day),
        ["user_id"],
        "_day",
        ["created_at", "_id"],
        "number_order",
    )
    return numbered.select(
        F.col("_id").alias("order_id"),
        "user_id",
        "order_num",
        "created_at",
        F.col("number_order").cast("int").alias("number_order"),
    )


def not_deleted(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows whose soft-delete flag is exactly false (NULL counts as deleted)."""
    return df.where(F.col(flag).eqNullSafe(F.lit(False)))


def active_products(products: DataFrame) -> DataFrame:
    """Catalogue products that are not soft-deleted."""
    return not_deleted(products)


def product_subcategories(active: DataFrame) -> DataFrame:
    """Bridge from product to each subcategory id in its text list.

    The list text loses every ``["`` and ``"]`` and is split on ``","``
    exactly, so ``[]`` gives the token ``[]`` and a space after a comma keeps
    one token; NULL text gives no rows.
    """
    text = F.replace(F.replace(F.col("subcategories"), F.lit('["'), F.lit("")), F.lit('"]'), F.lit(""))
    return active.select(
        F.col("_id").alias("product_id"),
        F.explode(F.split(text, '","')).alias("subcategory"),
    )


def english_title(title: F.Column) -> F.Column:
    """The ``en`` value of a JSON title, escapes decoded, with every ``"`` removed."""
    return F.replace(F.get_json_object(title, "$.en"), F.lit('"'), F.lit(""))


def category_dimension(categories: DataFrame) -> DataFrame:
    """Live categories with their English sub-category and category names.

    With a parent whose title is set, ``category`` is the parent's name and
    ``sub_category`` the row's own; otherwise ``category`` is the row's name
    and ``sub_category`` is NULL. Parents count in any deletion state.
    """
    c = not_deleted(categories).alias("c")
    p = categories.select(F.col("_id").alias("_pid"), F.col("title").alias("_ptitle"))
    joined = c.join(p, F.col("c.parent_id") == F.col("_pid"), "left")
    has_parent = F.col("_ptitle").isNotNull()
    own = english_title(F.col("c.title"))
    return joined.select(
        F.col("c._id").alias("category_id"),
        F.when(has_parent, own).alias("sub_category"),
        F.when(has_parent, english_title(F.col("_ptitle"))).otherwise(own).alias("category"),
    )


def enrich_order_lines(
    history_lines: DataFrame, sequence: DataFrame, locations: DataFrame, products: DataFrame
) -> DataFrame:
    """Adds ``number_order`` (by ``order_num``), ``location_code`` and ``sku``.

    A repeated delivered order multiplies rows through the ``order_num`` join;
    deleted products still give their SKU.
    """
    seq = sequence.select(F.col("order_num").alias("_seq_num"), "number_order")
    loc = locations.select(F.col("_id").alias("_loc_id"), "location_code")
    prod = products.select(F.col("_id").alias("_prod_id"), "sku")
    return (
        history_lines.join(seq, F.col("order_num") == F.col("_seq_num"), "left")
        .join(loc, F.col("location_id") == F.col("_loc_id"), "left")
        .join(prod, F.col("product_id") == F.col("_prod_id"), "left")
        .drop("_seq_num", "_loc_id", "_prod_id")
    )


def lines_with_categories(enriched: DataFrame, bridge: DataFrame, dimension: DataFrame) -> DataFrame:
    """Many-to-many attachment of subcategory ids and names to enriched lines."""
    b = bridge.select(F.col("product_id").alias("_b_product"), "subcategory")
    return enriched.join(b, F.col("product_id") == F.col("_b_product"), "left").join(
        dimension, F.col("subcategory") == F.col("category_id"), "left"
    ).drop("_b_product", "category_id")


def with_sku(lines: DataFrame, products: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """Lines with their local ``date`` and ``sku``, which is all that :func:`first_sku_week` needs."""
    prod = products.select(F.col("_id").alias("_prod_id"), "sku")
    dated = lines.withColumn("date", local_date("created_at", tz))
    return dated.join(prod, F.col("product_id") == F.col("_prod_id"), "left").drop("_prod_id")


def first_sku_week(enriched: DataFrame) -> DataFrame:
    """Earliest Sunday week per (user, SKU); NULL SKUs form one group per user."""
    return enriched.groupBy("user_id", "sku").agg(
        F.min(week_start(F.col("date"), "sunday")).alias("first_sku_week")
    )


def sku_sales_mart(categorised: DataFrame, first_weeks: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """The sales fact table: calendar, order sequence, SKU week, category, margin and flags.

    ``first_weeks`` comes from :func:`first_sku_week`.
    ``prev_week`` is the date plus seven days, as the dashboard defines it.
    ``sale_flg`` and ``promo_flg`` are 1 for any non-NULL value, even ``false``
    or empty text.
    """
    firsts = first_weeks.select(
        F.col("user_id").alias("_f_user"), F.col("sku").alias("_f_sku"), "first_sku_week"
    )
    joined = categorised.join(
        firsts,
        F.col("user_id").eqNullSafe(F.col("_f_user")) & F.col("sku").eqNullSafe(F.col("_f_sku")),
        "left",
    )
    price, qty, cost = F.col("price_per_unit"), F.col("quantity"), F.col("cost_price")
    return joined.select(
        "order_id",
        local_datetime("created_at", tz).alias("created_at"),
        "date",
        week_start(F.col("date"), "sunday").alias("week"),
        F.date_add(F.col("date"), 7).alias("prev_week"),
        "number_order",
        "first_sku_week",
        "sku",
        "order_num",
        "user_id",
        "sub_category",
        "category",
        "location_code",
        price.alias("pseudo_price_per_unit"),
        qty.alias("quantity"),
        (price * qty.cast("double")).alias("total_pseudo_price_per_unit"),
        cost.alias("cost_price"),
        (cost * qty.cast("double")).alias("total_cost_price_per_unit"),
        "preceding_date_purchase",
        F.when(F.col("preceding_date_purchase").isNotNull(), "Repeat").otherwise("New").alias(
            "repeat_purchase_flg"
        ),
        (price - cost).alias("pseudo_margin"),
        F.when(F.col("sale").isNotNull(), 1).otherwise(0).alias("sale_flg"),
        "promo",
        F.when(F.col("promo").isNotNull(), 1).otherwise(0).alias("promo_flg"),
        "source",
    )


def _money_sum(c: F.Column) -> F.Column:
    return F.sum(c.cast(MONEY))


def sku_weekly_sales(lines: DataFrame, products: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """Orders, units, revenue, cost and margin per Sunday week and SKU.

    Lines without a product are skipped; products sharing a SKU are summed
    together. Lines are first reduced per (week, SKU, order), so the distinct
    order count needs no separate distinct aggregate.
    """
    prod = products.select(F.col("_id").alias("_prod_id"), "sku")
    rows = (
        lines.where(F.col("product_id").isNotNull())
        .join(prod, F.col("product_id") == F.col("_prod_id"), "left")
        .select(
            week_start(local_date("created_at", tz), "sunday").alias("week"),
            "sku",
            "order_id",
            "quantity",
            (F.col("price_per_unit") * F.col("quantity")).alias("_revenue"),
            (F.col("cost_price") * F.col("quantity")).alias("_cost"),
        )
    )
    per_order = rows.groupBy("week", "sku", "order_id").agg(
        F.sum("quantity").alias("units"),
        _money_sum(F.col("_revenue")).alias("revenue"),
        _money_sum(F.col("_cost")).alias("cost"),
    )
    out = per_order.groupBy("week", "sku").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
    )
    return out.select(
        "week",
        "sku",
        "orders",
        "units",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("cost").cast("double").alias("cost"),
        (F.col("revenue") - F.col("cost")).cast("double").alias("margin"),
    )


def category_weekly_sales(
    lines: DataFrame, delivered: DataFrame, bridge: DataFrame, dimension: DataFrame, tz: str = "Asia/Dubai"
) -> DataFrame:
    """Lines, units, revenue and margin per week, category and sub-category, as the rows of the sales mart add up.

    There a line counts once for each delivered copy of its order number and for each subcategory of its product. Here the copies
    are a factor, and lines are summed per week and product before the categories join.
    """
    copies = delivered.groupBy(F.col("order_num").alias("_num")).agg(F.count("*").alias("_copies"))
    counted = lines.join(copies, F.col("order_num") == F.col("_num"), "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    times = F.col("_copies").cast("decimal(10,0)")
    total = lambda price: (F.col(price) * F.col("quantity").cast("double")).cast(MONEY)
    money = lambda amount: F.sum((amount * times).cast(MONEY))
    per_product = counted.groupBy(week_start(local_date("created_at", tz), "sunday").alias("week"), "product_id").agg(
        F.sum("_copies").alias("lines"),
        F.sum(F.col("quantity") * F.col("_copies")).alias("units"),
        money(total("price_per_unit")).alias("revenue"),
        money(total("price_per_unit") - total("cost_price")).alias("margin"),
    )
    return lines_with_categories(per_product, bridge, dimension).groupBy("week", "category", "sub_category").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("margin").cast("double").alias("margin"),
    )


def repeat_purchase_share(history_lines: DataFrame) -> DataFrame:
    """Per Sunday week: product lines, lines repeating an earlier purchase, and their share."""
    rows = history_lines.where(F.col("product_id").isNotNull()).select(
        week_start(F.col("date"), "sunday").alias("week"),
        F.col("preceding_date_purchase").isNotNull().cast("int").alias("_repeat"),
    )
    out = rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_repeat").cast("long").alias("repeat_lines")
    )
    return out.withColumn("repeat_share", F.col("repeat_lines") / F.col("lines"))


def sku_weekly_repeat_rate(lines: DataFrame, products: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """Per SKU and Sunday week: buyers, buyers who bought the SKU in an earlier week, and their share.

    Lines without a user or without a known SKU are left out (there is no
    buyer or no SKU to repeat). Each user is reduced to one row per SKU and
    week before the first week is found, so the window runs over at most one
    row per week of a user and SKU.
    """
    prod = products.select(F.col("_id").alias("_prod_id"), "sku")
    week = week_start(local_date("created_at", tz), "sunday")
    bought = (
        lines.join(prod, F.col("product_id") == F.col("_prod_id"))
        .where(F.col("user_id").isNotNull() & F.col("sku").isNotNull())
        .select("user_id", "sku", week.alias("week"))
        .distinct()
    )
    first = F.min("week").over(Window.partitionBy("user_id", "sku"))
    per_week = bought.withColumn("_repeat", F.col("week") > first).groupBy("sku", "week").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_repeat"), F.lit(1))).alias("repeat_buyers"),
    )
    return per_week.withColumn("repeat_share", (F.col("repeat_buyers") / F.col("buyers")).cast("double"))


def order_local_calendar(orders: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """Every order row's local wall-clock time, date, Sunday week and Friday week."""
    day = local_date("created_at", tz)
    return orders.select(
        F.col("_id").alias("order_id"),
        "created_at",
        local_datetime("created_at", tz).alias("created_local"),
        day.alias("local_date"),
        week_start(day, "sunday").alias("week_sunday"),
        week_start(day, "friday").alias("week_friday"),
    )
