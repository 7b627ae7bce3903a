"""Distribute the exact pairwise comparison of a neighbourhood's sets across tasks, skipping guaranteed matches.

A neighbourhood is split into blocks of bounded size. Each pair of blocks, a *tile*, is compared with a matrix product.

A neighbourhood with several blocks also has a *centre*: the shingles that occur in a majority of its sets. Jaccard
distance satisfies the triangle inequality, so the sets within half the maximum distance of the centre, the *core*, all
match each other. Their links are counted without comparison; only the other sets, the *rim*, are compared to every block.

A neighbourhood may also be sparse, with few candidate pairs, as in a long chain of revisions. It is then tiled per forest
node, at a cost proportional to the chain's length. Each pair is counted only in the lowest node that its sets share.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from shoptrail.llm.shingle_sets import (
    meets_jaccard_threshold,
    tile_links,
    find_similar_pairs,
)
from shoptrail.operators.joins import join_dimension
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.workspace import materialize

_GROUP_KEY = ["neighbourhood", "node"]
_TILE_KEY = [*_GROUP_KEY, "down", "across"]
_SHINGLES_PER_BLOCK = 500_000
# Each set has a node in every tree, so grouping by node isn't worthwhile for this many blocks or fewer.
_SMALL_GROUP_BLOCKS = 8


def _assign_neighbourhood_groups(sets: DataFrame) -> DataFrame:
    """Assign all sets in a neighbourhood to a single group."""
    return sets.withColumns(
        {"node": lit(0).cast("bigint"), "lower_nodes": array().cast("array<bigint>")}
    )


def _assign_node_groups(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Explode each set into one row per ``node``, listing its smaller node ids in ``lower_nodes``."""
    set_nodes_df = nodes.groupBy("set_id").agg(
        sort_array(collect_set("node")).alias("nodes")
    )
    exploded_df = sets.join(set_nodes_df, "set_id").withColumn("node", explode("nodes"))
    return exploded_df.withColumn(
        "lower_nodes", F.filter("nodes", lambda other: other < col("node"))
    ).drop("nodes")


@dataclass(frozen=True)
class Tiling:
    """Compares sets tile by tile, looking up their ``shingles`` in ``shingled`` by ``set_id``.

    The input ``sets`` have ``set_id``, ``neighbourhood``, ``n_shingles`` and ``copies``, the number of documents
    each set represents. The forest's ``nodes`` are rows of ``node`` and ``set_id``.
    """

    shingled: DataFrame
    threshold: float
    block_sets: int

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the sets that match ``condition``."""
        weight = greatest(
            col("n_shingles") / _SHINGLES_PER_BLOCK, lit(1 / self.block_sets)
        )
        return ceil(F.sum(when(condition, weight).otherwise(0)))

    def _with_shingles(self, sets: DataFrame) -> DataFrame:
        return self.shingled.select("set_id", "shingles").join(sets, "set_id")

    def mark_cores(self, sets: DataFrame) -> DataFrame:
        """Add the ``in_core`` column. A centre is less than twice the average set size in its neighbourhood."""
        sizes = sets.groupBy("neighbourhood").agg(
            count("*").alias("n_sets"), self._blocks(lit(True)).alias("n")
        )
        multi_block_df = sizes.filter("n > 1").drop("n")
        if multi_block_df.isEmpty():
            return sets.withColumn("in_core", lit(False))
        members_df = self._with_shingles(
            join_dimension(sets, multi_block_df, "neighbourhood")
        )
        exploded_df = members_df.select(
            "neighbourhood", "n_sets", explode("shingles").alias("shingle")
        )
        majority_df = (
            exploded_df.groupBy(exploded_df.columns)
            .count()
            .filter("2 * count > n_sets")
        )
        centres_df = materialize(
            majority_df.groupBy("neighbourhood").agg(
                collect_list("shingle").alias("centre")
            ),
            "centres",
        )

        overlap_df = join_dimension(
            members_df, centres_df, "neighbourhood", keys_from=sets
        )
        overlap_df = overlap_df.withColumn(
            "overlap", size(array_intersect("shingles", "centre")).cast("bigint")
        )
        in_core = meets_jaccard_threshold(
            (1 + self.threshold) / 2,
            col("overlap"),
            expr("n_shingles + size(centre) - overlap"),
        )
        core_flags_df = overlap_df.select("set_id", in_core.alias("in_core"))
        return materialize(
            sets.join(core_flags_df, "set_id", "left").fillna({"in_core": False}),
            "cores",
        )

    def _sizes(self, grouped_df: DataFrame) -> DataFrame:
        """Compute each group's rim and core statistics, and ``n_dealt``, the total row count its tiles would have."""
        in_core = col("in_core")
        rim_blocks = self._blocks(~in_core)
        core_blocks = self._blocks(in_core)
        sizes = grouped_df.groupBy(_GROUP_KEY).agg(
            count("*").alias("n_sets"),
            rim_blocks.alias("rim_blocks"),
            core_blocks.alias("core_blocks"),
            (count("*") * rim_blocks + count_if(~in_core) * core_blocks).alias(
                "n_dealt"
            ),
            F.min(when(in_core, col("set_id"))).alias("core_lowest"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
        )
        return materialize(sizes, "groups")

    def _placed(
        self, grouped_df: DataFrame, sizes: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Join sets to their group sizes, splitting a neighbourhood by node when that shuffles fewer rows."""
        large_df = sizes.filter(col("rim_blocks") > _SMALL_GROUP_BLOCKS).selectExpr(
            "neighbourhood", "n_dealt AS as_whole"
        )
        if large_df.isEmpty():
            return join_dimension(grouped_df, sizes, _GROUP_KEY)
        by_node_df = _assign_node_groups(
            join_dimension(grouped_df, large_df, "neighbourhood", "left_semi"), nodes
        )
        node_sizes = self._sizes(by_node_df).filter("n_sets > 1")
        costs_df = (
            node_sizes.groupBy("neighbourhood")
            .agg(F.sum("n_dealt").alias("in_parts"))
            .join(large_df, "neighbourhood")
        )
        sparse_df = materialize(
            costs_df.filter("in_parts < as_whole").select("neighbourhood"), "sprawling"
        )
        unsplit_df = join_dimension(
            grouped_df, sizes.join(sparse_df, "neighbourhood", "left_anti"), _GROUP_KEY
        )
        return unsplit_df.unionByName(
            join_dimension(
                by_node_df,
                join_dimension(node_sizes, sparse_df, "neighbourhood", "left_semi"),
                _GROUP_KEY,
            )
        )

    def _tiles(self, sets: DataFrame) -> GroupedData:
        """Join sets to their shingles and group them by tile (block pair). Rim blocks are numbered first."""
        in_core = col("in_core")
        set_hash = xxhash64("set_id")
        rim_blocks = col("rim_blocks")
        core_blocks = col("core_blocks")
        block = when(in_core, rim_blocks + pmod(set_hash, core_blocks)).otherwise(
            pmod(set_hash, rim_blocks)
        )
        other_block = explode(
            sequence(
                lit(0),
                when(in_core, rim_blocks).otherwise(rim_blocks + core_blocks) - 1,
            )
        )
        replicated_df = self._with_shingles(sets.filter(rim_blocks > 0)).withColumns(
            {"block": block, "meets": other_block}
        )
        tiled_df = replicated_df.withColumns(
            {"down": least("block", "meets"), "across": greatest("block", "meets")}
        )
        tiled_df = tiled_df.select(
            *_TILE_KEY, "block", "set_id", "copies", "shingles", "lower_nodes"
        )
        return tiled_df.repartition(
            get_shuffle_partitions(sets.sparkSession), *_TILE_KEY
        ).groupBy(*_TILE_KEY)

    def links(self, sets: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return rows of ``set_id``, the ``lowest`` connected set in a tile or core, and document ``links`` to be summed."""
        threshold = self.threshold
        grouped_df = _assign_neighbourhood_groups(self.mark_cores(sets))
        sizes = self._sizes(grouped_df)
        tile_links_df = self._tiles(
            self._placed(grouped_df, sizes, nodes)
        ).applyInArrow(
            lambda tile: tile_links(tile, threshold),
            "set_id bigint, lowest bigint, links bigint",
        )
        cores_df = join_dimension(grouped_df.filter("in_core"), sizes, _GROUP_KEY)
        return tile_links_df.union(
            cores_df.selectExpr("set_id", "core_lowest", "core_copies - copies")
        )

    def pairs(self, sets: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each similar pair once, as ``set_id``, the larger ``other_set_id`` and their ``similarity``."""
        threshold = self.threshold
        grouped_df = _assign_neighbourhood_groups(
            sets.withColumn("in_core", lit(False))
        )
        return self._tiles(
            self._placed(grouped_df, self._sizes(grouped_df), nodes)
        ).applyInArrow(
            lambda tile: find_similar_pairs(tile, threshold),
            "set_id bigint, other_set_id bigint, similarity double",
        )
