"""Exact top-k co-occurring items for each item, ranked by the number of shared baskets.

Identical baskets are deduplicated and weighted. A regular basket generates a bounded number of pairs per
item. Bulk baskets are never exploded into pairs. Instead, items that appear in exactly the same bulk baskets
form an equivalence class (``kind``) and overlaps are counted between classes. Only the lowest few ids in a
class can reach the top k through bulk baskets alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    conv,
    count,
    desc,
    explode,
    sha2,
    size,
    sort_array,
    substring,
)

from shoptrail.operators.joins import join_dimension
from shoptrail.operators.ranking import top_rows_per_group
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.workspace import materialize

BULK_BASKET_ITEMS = 256


def _top_pairs(pairs: DataFrame, group_col: str, k: int) -> DataFrame:
    return top_rows_per_group(pairs, [group_col], [desc("baskets"), "partner"], k)


def _repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition before an explode, as Spark would otherwise allocate too few tasks based on the small input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def _count_regular_pairs(baskets: DataFrame) -> DataFrame:
    basket_items = _repartition_for_explode(baskets, "items").select(
        explode("items").alias("item"), "items", "weight"
    )
    pairs = basket_items.select(
        "item", explode("items").alias("partner"), "weight"
    ).filter("item != partner")
    return pairs.groupBy("item", "partner").agg(F.sum("weight").alias("baskets"))


def _item_classes_and_overlaps(bulk_baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each item's equivalence class (``kind``) and the number of bulk ``baskets`` shared by each class pair."""
    hashed = bulk_baskets.withColumn("basket", sha2(col("items").cast("string"), 256))
    basket_items = materialize(
        hashed.select("basket", "weight", explode("items").alias("item")),
        "bulk-members",
    )
    # Sum two 60-bit slices of each basket's digest to fingerprint a set of baskets without collecting it.
    digests = [
        F.sum(conv(substring("basket", start, 15), 16, 10).cast("decimal(28,0)"))
        for start in (1, 16)
    ]
    classes = materialize(
        basket_items.groupBy("item").agg(concat_ws("-", *digests).alias("kind")),
        "bulk-kinds",
    )

    basket_classes = (
        join_dimension(basket_items, classes, "item")
        .select("basket", "weight", "kind")
        .distinct()
    )
    basket_classes = materialize(basket_classes, "bulk-holdings")
    partners = basket_classes.selectExpr("basket", "kind AS partner_kind")
    class_pairs = join_dimension(
        _repartition_for_explode(basket_classes, "kind"),
        partners,
        "basket",
        keys_from=basket_classes,
    )
    overlaps = class_pairs.groupBy("kind", "partner_kind").agg(
        F.sum("weight").alias("baskets")
    )
    return classes, materialize(overlaps, "bulk-overlaps")


def _with_bulk_baskets(pairs: DataFrame, bulk_baskets: DataFrame, k: int) -> DataFrame:
    """Add bulk baskets to the pair counts, and include pairs that could reach the top k through bulk baskets alone."""
    classes, overlaps = _item_classes_and_overlaps(bulk_baskets)
    partner_classes = classes.selectExpr("item AS partner", "kind AS partner_kind")

    # Keep k + 1, because an item may be among its own class's top partners.
    top_members = top_rows_per_group(
        partner_classes, ["partner_kind"], ["partner"], k + 1
    ).drop("place")
    top_by_class = _top_pairs(
        join_dimension(overlaps, top_members, "partner_kind"), "kind", k + 1
    )
    bulk_pairs = join_dimension(
        classes, top_by_class.select("kind", "partner", "baskets"), "kind"
    ).filter("item != partner")

    with_classes = join_dimension(
        join_dimension(pairs, classes, "item", "left"),
        partner_classes,
        "partner",
        "left",
        keys_from=pairs,
    )
    bulk_counts = overlaps.withColumnRenamed("baskets", "bulk_baskets")
    total_counts = join_dimension(
        with_classes, bulk_counts, ["kind", "partner_kind"], "left"
    ).selectExpr("item", "partner", "baskets + coalesce(bulk_baskets, 0) AS baskets")
    candidates = total_counts.unionByName(bulk_pairs.drop("kind"))
    return candidates.groupBy("item", "partner").agg(F.max("baskets").alias("baskets"))


def top_partners(
    df: DataFrame, k: int, bulk_threshold: int = BULK_BASKET_ITEMS
) -> DataFrame:
    """Return the top ``k`` co-occurring items for each item in the ``items`` array column.

    The result has ``item``, ``partner``, ``baskets`` and ``place`` (the rank). Ties are broken by ascending
    ``partner``. ``bulk_threshold`` only selects the counting strategy; it never changes the result.
    """
    itemsets = df.select(sort_array(array_distinct("items")).alias("items")).filter(
        "size(items) > 1"
    )
    baskets = materialize(
        itemsets.groupBy("items").agg(count("*").alias("weight")), "baskets"
    )
    is_bulk = size("items") > bulk_threshold
    pairs = _count_regular_pairs(baskets.filter(~is_bulk))
    if not baskets.filter(is_bulk).isEmpty():
        pairs = _with_bulk_baskets(
            materialize(pairs, "pairs"), baskets.filter(is_bulk), k
        )
    return _top_pairs(pairs, "item", k)
