"""Score products by PageRank over click transitions rather than by raw click counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoptrail.functions.times import MINUTE
from shoptrail.jobs import job
from shoptrail.operators.partitions import partitions_for_scan
from shoptrail.operators.random_walk import compute_pagerank
from shoptrail.operators.sequences import consecutive_steps
from shoptrail.runtime import shuffling_into
from shoptrail.sources.actions import (
    SESSION_KEY,
    behaviour_conditions,
    read_actions,
    session_actions,
)
from shoptrail.workspace import materialize


@job
def product_browse_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each clicked product's PageRank on the weighted graph of click-to-click transitions."""
    clicks = session_actions(
        read_actions(spark, data_dir).filter(behaviour_conditions()["click"])
    )
    edges = (
        consecutive_steps(clicks, SESSION_KEY, "click_product_id", slice_seconds=MINUTE)
        .groupBy(col("item").alias("source"), col("next_item").alias("target"))
        .agg(count("*").alias("weight"), F.sum("copies").alias("clicks"))
    )
    with shuffling_into(spark, partitions_for_scan(clicks)):
        edges = materialize(edges, "click-paths")
        products = edges.groupBy(col("source").alias("node")).agg(
            F.sum("clicks").alias("click_count")
        )
        products = materialize(products, "clicked-products")
    scores = compute_pagerank(
        products.select("node"),
        edges.filter("source != target").drop("clicks"),
        damping,
    )
    num_partitions = partitions_for_scan(scores)
    scored = products.repartition(num_partitions, "node").join(
        scores.repartition(num_partitions, "node"), "node"
    )
    return scored.withColumnRenamed("node", "product_id")
