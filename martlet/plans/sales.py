"""SKU sales fact table, its building blocks and weekly sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import sales as L
from martlet.sources import materialize, read_table

TZ = "Asia/Dubai"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def delivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered order rows."""
    return L.delivered_orders(_orders(spark, tables_dir))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per JSON line of each delivered order."""
    return L.order_lines(delivered_orders(spark, tables_dir))


def previous_product_purchase(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Delivered lines with the date of the user's previous purchase of the product.

    The parsed lines feed two branches (per-day numbering and the per-key
    day list), so they are saved once instead of parsing the JSON twice.
    """
    return L.previous_product_purchase(materialize(order_lines(spark, tables_dir)), tz)


def delivered_order_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each delivered order among its user's."""
    return L.delivered_order_sequence(delivered_orders(spark, tables_dir))


def active_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products that are not soft-deleted."""
    return L.active_products(read_table(spark, tables_dir, "products"))


def product_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product to subcategory-id bridge of live products."""
    return L.product_subcategories(active_products(spark, tables_dir))


def category_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live categories with English sub-category and category names."""
    return L.category_dimension(read_table(spark, tables_dir, "categories"))


def enrich_order_lines(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Delivered lines with order sequence, location code and SKU."""
    return L.enrich_order_lines(
        previous_product_purchase(spark, tables_dir, tz),
        delivered_order_sequence(spark, tables_dir),
        read_table(spark, tables_dir, "locations"),
        read_table(spark, tables_dir, "products"),
    )


def lines_with_categories(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Enriched lines with subcategory ids and names (one row per subcategory)."""
    out = L.lines_with_categories(
        enrich_order_lines(spark, tables_dir, tz),
        product_subcategories(spark, tables_dir),
        category_dimension(spark, tables_dir),
    )
    return out.select(
        "order_id", "pos", "order_num", "product_id", "number_order", "subcategory", "sub_category", "category"
    )


def first_sku_week(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """First Sunday week in which each user bought each SKU."""
    return L.first_sku_week(L.with_sku(order_lines(spark, tables_dir), read_table(spark, tables_dir, "products"), tz))


def sku_sales_mart(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """The sales fact table of delivered order lines.

    The parsed order lines are saved once. The table joins them with everything it shows; each user's first
    SKU week needs only the lines and their products.
    """
    lines, products = materialize(order_lines(spark, tables_dir)), read_table(spark, tables_dir, "products")
    enriched = L.enrich_order_lines(
        L.previous_product_purchase(lines, tz), delivered_order_sequence(spark, tables_dir), read_table(spark, tables_dir, "locations"), products
    )
    categorised = L.lines_with_categories(enriched, product_subcategories(spark, tables_dir), category_dimension(spark, tables_dir))
    return L.sku_sales_mart(categorised, L.first_sku_week(L.with_sku(lines, products, tz)), tz)


def sku_weekly_sales(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Weekly orders, units, revenue, cost and margin per SKU."""
    return L.sku_weekly_sales(order_lines(spark, tables_dir), read_table(spark, tables_dir, "products"), tz)


def category_weekly_sales(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Weekly lines, units, revenue and margin per category and sub-category."""
    return L.category_weekly_sales(
        order_lines(spark, tables_dir),
        delivered_orders(spark, tables_dir),
        product_subcategories(spark, tables_dir),
        category_dimension(spark, tables_dir),
        tz,
    )


def sku_weekly_repeat_rate(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Per SKU and week, the share of its buyers who had bought it in an earlier week."""
    return L.sku_weekly_repeat_rate(order_lines(spark, tables_dir), read_table(spark, tables_dir, "products"), tz)


def repeat_purchase_share(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Weekly share of delivered lines repeating an earlier purchase."""
    return L.repeat_purchase_share(previous_product_purchase(spark, tables_dir, tz))


def order_local_calendar(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Local wall-clock time, date and both week starts of every order row."""
    return L.order_local_calendar(_orders(spark, tables_dir), tz)
