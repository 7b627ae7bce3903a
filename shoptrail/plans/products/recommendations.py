"""Product recommendations based on each user's category affinity.

The model assumes that a user chooses a category by affinity, then a product within it by popularity.
Affinity is estimated from the products the user clicked and smoothed towards the global distribution with
``prior_clicks`` pseudo-counts (a Dirichlet prior). A product's score is

    popularity * (prior_clicks / total popularity + user's clicked products in category / category popularity)

where popularity is the number of distinct users who clicked it. The ranking within a category is the same for
all users, so a user's top unseen products are near the top of a *scope* (the ``shelf`` column): one of their
categories, or all products. Taking the top (seen in scope + requested count) products from each scope gives
the exact top N without scoring every user-product pair.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    when,
)

from shoptrail.jobs import job
from shoptrail.operators.expansion import expand_range
from shoptrail.operators.joins import join_dimension
from shoptrail.operators.ranking import with_global_row_number, top_rows_per_group
from shoptrail.sources.actions import behaviour_conditions, read_actions
from shoptrail.workspace import materialize

_GLOBAL_SCOPE = "all"


def _explode_scopes(products: DataFrame) -> DataFrame:
    """Emit each row twice: once for its category scope and once for the global scope."""
    return products.withColumn(
        "shelf", explode(array(col("category_id").cast("string"), lit(_GLOBAL_SCOPE)))
    )


def _candidates(
    seen: DataFrame, products: DataFrame, count: int, prior_clicks: float
) -> DataFrame:
    """Score the top products in each user's scopes. If a product appears in two scopes, the higher score is correct."""
    ranked_products = materialize(
        with_global_row_number(
            _explode_scopes(products),
            ["shelf", desc("popularity"), "product_id"],
            "slot",
        ),
        "stock",
    )
    scope_stats = ranked_products.groupBy("shelf").agg(
        F.min("slot").alias("front"),
        F.max("slot").alias("back"),
        F.sum("popularity").alias("shelf_popularity"),
    )
    categorised = join_dimension(
        seen, products.select("product_id", "category_id"), "product_id"
    )
    seen_counts = (
        _explode_scopes(categorised)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("seen"))
    )

    affinity = when(col("shelf") == _GLOBAL_SCOPE, 0.0).otherwise(
        col("seen") / col("shelf_popularity")
    )
    candidate_ranges = join_dimension(seen_counts, scope_stats, "shelf").select(
        "user_id",
        (affinity + prior_clicks / max(seen.count(), 1)).alias("taste"),
        "front",
        least("back", col("front") + col("seen") + (count - 1)).alias("last"),
    )
    positions = expand_range(candidate_ranges, "front", "last", "slot")
    candidates = join_dimension(
        positions, ranked_products.select("slot", "product_id", "popularity"), "slot"
    )
    return candidates.selectExpr("user_id", "product_id", "taste * popularity AS score")


def recommend(clicks: DataFrame, count: int, prior_clicks: float) -> DataFrame:
    """For each user in ``clicks``, return the top ``count`` products that only other users have clicked."""
    interactions = clicks.groupBy(
        "user_id", col("click_product_id").alias("product_id")
    ).agg(F.max("click_category_id").alias("category_id"))
    interactions = materialize(interactions, "interactions")
    products = interactions.groupBy("product_id").agg(
        F.count("*").alias("popularity"), F.max("category_id").alias("category_id")
    )
    seen = interactions.select("user_id", "product_id")
    candidates = _candidates(
        seen, materialize(products, "popularity"), count, prior_clicks
    )

    unseen = (
        candidates.unionByName(seen, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_seen"))
        .filter("NOT is_seen")
    )
    top_products = top_rows_per_group(
        unseen, ["user_id"], [desc("score"), "product_id"], count
    )
    return top_products.select("user_id", "place", "product_id", "score")


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    before: str = "2019-11-24",
    count: int = 10,
    prior_clicks: float = 50.0
) -> DataFrame:
    """Recommend unseen products to each user, based on clicks with an ``action_date`` earlier than ``before``."""
    clicks = read_actions(spark, data_dir).filter(
        behaviour_conditions()["click"] & (col("action_date") < before)
    )
    return recommend(clicks, count, prior_clicks)
