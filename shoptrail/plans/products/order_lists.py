"""Reports on the order and payment ID lists in the action log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, coalesce, col, explode, posexplode

from shoptrail.functions.text import parse_id_list, listed_ids_or_empty
from shoptrail.jobs import job
from shoptrail.operators.cooccurrence import top_partners
from shoptrail.operators.sets import subtract_keeping_repeats
from shoptrail.sources.actions import (
    LIST_COLUMNS,
    SESSION_KEY,
    explode_interactions,
    read_actions,
)


def _zip_category_product_ids(behaviour: str) -> Column:
    """Zip a behaviour's category and product IDs, padding the shorter array with nulls."""
    id_arrays = (
        listed_ids_or_empty(col(f"{behaviour}_{entity}_ids")).alias(f"{entity}_id")
        for entity in ("category", "product")
    )
    return arrays_zip(*id_arrays).alias(behaviour)


def _explode_product_ids(actions: DataFrame, ids_col: str) -> DataFrame:
    product_ids = col(ids_col)
    return actions.filter(product_ids.isNotNull()).select(
        "user_id", explode(parse_id_list(product_ids)).alias("product_id")
    )


@job
def order_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the order and payment lists into one row per entry, pairing products and categories by position."""
    return (
        read_actions(spark, data_dir)
        .filter(coalesce(*LIST_COLUMNS).isNotNull())
        .select(
            *SESSION_KEY,
            _zip_category_product_ids("order"),
            _zip_category_product_ids("pay"),
        )
        .unpivot(list(SESSION_KEY), ["order", "pay"], "behaviour", "entries")
        .select(
            *SESSION_KEY, "behaviour", posexplode("entries").alias("position", "entry")
        )
        .selectExpr(
            *SESSION_KEY,
            "behaviour",
            "position + 1 AS entry_no",
            "entry.category_id",
            "entry.product_id",
        )
    )


@job
def distinct_user_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-product interactions for clicks, orders and payments."""
    return explode_interactions(
        read_actions(spark, data_dir), "product", "user_id"
    ).distinct()


@job
def ordered_not_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each user ordered but never paid for, keeping duplicates."""
    actions = read_actions(spark, data_dir)
    return subtract_keeping_repeats(
        _explode_product_ids(actions, "order_product_ids"),
        _explode_product_ids(actions, "pay_product_ids"),
    )


@job
def products_ordered_together(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products most frequently ordered together with each product."""
    product_ids = col("order_product_ids")
    orders = (
        read_actions(spark, data_dir)
        .filter(product_ids.contains(","))
        .select(parse_id_list(product_ids).alias("items"))
    )
    return top_partners(orders, count).selectExpr(
        "item AS product_id",
        "place",
        "partner AS partner_id",
        "baskets AS basket_count",
    )
