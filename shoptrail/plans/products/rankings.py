"""Category and product popularity rankings. All actions are included regardless of timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide

from shoptrail.functions.text import non_empty
from shoptrail.jobs import job
from shoptrail.operators.joins import join_dimension, build_report_grid
from shoptrail.operators.ranking import top_rows, top_rows_per_group, zip_by_row_number
from shoptrail.sources.actions import (
    NO_ID,
    SESSION_KEY,
    behaviour_conditions,
    count_interactions,
    read_actions,
)
from shoptrail.sources.products import with_seller_type
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize

_COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


def get_top_categories(actions: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` categories by clicks, then orders, then payments, breaking ties by lowest ID."""
    order_by = [*map(desc, _COUNT_COLUMNS), "category_id"]
    return top_rows(count_interactions(actions, "category"), order_by, count).select(
        "place", "category_id", *_COUNT_COLUMNS
    )


@job
def top_categories(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top product categories by clicks, then orders, then payments."""
    return get_top_categories(read_actions(spark, data_dir), count)


@job
def top_category_sessions(
    spark: SparkSession, data_dir: str, *, categories: int = 10, sessions: int = 10
) -> DataFrame:
    """Return the sessions with the most clicks in each of the top categories."""
    actions = read_actions(spark, data_dir)
    top_category_ids = get_top_categories(actions, categories).select("category_id")
    clicks = actions.filter(non_empty(col("session_id"))).selectExpr(
        *SESSION_KEY, "click_category_id AS category_id"
    )
    counts = (
        join_dimension(clicks, top_category_ids, "category_id", "left_semi")
        .groupBy("category_id", *SESSION_KEY)
        .agg(F.count("*").alias("click_count"))
    )
    top_sessions = top_rows_per_group(
        counts, ["category_id"], [desc("click_count"), *SESSION_KEY], sessions
    )
    return top_sessions.select("category_id", "place", *SESSION_KEY, "click_count")


@job
def area_top_products(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the most clicked products per sales area, with product name and seller type where available."""
    clicks = read_actions(spark, data_dir).filter(behaviour_conditions()["click"])
    clicks = clicks.selectExpr("city_id", "click_product_id AS product_id")
    areas = read_table(spark, data_dir, "city_area").select("city_id", "area")
    counts = (
        join_dimension(clicks, areas, "city_id")
        .groupBy("area", "product_id")
        .agg(F.count("*").alias("click_count"))
    )
    top_products = top_rows_per_group(
        counts, ["area"], [desc("click_count"), "product_id"], count
    )
    enriched = with_seller_type(
        top_products.join(
            read_table(spark, data_dir, "product_info"), "product_id", "left"
        )
    )
    return enriched.selectExpr(
        "area",
        "place",
        "product_id",
        "click_count",
        "product_name",
        "seller_type AS product_status",
    )


@job
def product_rank_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by clicks and by payments, and join the two full rankings on rank."""
    counts = materialize(
        count_interactions(read_actions(spark, data_dir), "product").drop(
            "order_count"
        ),
        "product-counts",
    )
    clicked = counts.filter("click_count > 0").selectExpr(
        "product_id AS clicked_product_id", "click_count"
    )
    paid = counts.filter("pay_count > 0").selectExpr(
        "product_id AS paid_product_id", "pay_count"
    )
    return zip_by_row_number(
        clicked,
        [desc("click_count"), "clicked_product_id"],
        paid,
        [desc("pay_count"), "paid_product_id"],
    )


@job
def seller_type_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clicks, orders and payments for first-party and third-party products."""
    sellers = with_seller_type(read_table(spark, data_dir, "product_info")).select(
        "product_id", "seller_type"
    )
    products = count_interactions(read_actions(spark, data_dir), "product").join(
        sellers, "product_id", "left"
    )
    totals = (
        products.fillna({"seller_type": "unknown"})
        .groupBy("seller_type")
        .agg(
            F.count("*").alias("product_count"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )
    return totals.withColumn("pay_rate", try_divide("pay_count", "order_count"))


@job
def city_category_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks for every combination of city and clicked category, zero-filled to show gaps in demand."""
    clicks = read_actions(spark, data_dir).filter(col("click_category_id") != NO_ID)
    grouped = clicks.groupBy("city_id", col("click_category_id").alias("category_id"))
    counts = materialize(grouped.agg(F.count("*").alias("click_count")), "grid-counts")
    cities = read_table(spark, data_dir, "city_area").select("city_id", "city_name")
    grid = build_report_grid(counts.select("category_id").distinct(), cities)
    filled = grid.join(counts, ["city_id", "category_id"], "left").fillna(
        {"click_count": 0}
    )
    return filled.select("city_id", "city_name", "category_id", "click_count")
