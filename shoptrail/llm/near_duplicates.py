"""Near-duplicate detection with a Jaccard similarity self-join on word shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative, the ``set_id``.
2. An LSH forest generates candidates. Those with too many shingles found in no other candidate cannot reach the
   threshold and are pruned, which removes documents that only share boilerplate.
3. Candidates connected through the forest form a neighbourhood. Sets of equal size that differ only in their unique
   shingles, such as filled-in templates, have the same overlap with every other set. They form one equivalence group
   (``kind`` in column names).
4. One representative per group is compared exactly with the rest of its neighbourhood (see ``tiles``). The comparison
   outputs only counts and a spanning forest.

Exact duplicates, filled-in templates, tight clusters and chains take linear work. The cost is still quadratic, though
spread across tasks, for a large cluster of many equivalence groups near the threshold, where no bound can separate
matches from non-matches.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import Columns, map_column, read_corpus, select_texts
from shoptrail.llm.link_classes import link_classes
from shoptrail.llm.lsh_forest import LshForest
from shoptrail.llm.ragged import to_list_array, packed
from shoptrail.llm.shingle_sets import (
    meets_jaccard_threshold,
    set_digests,
    shingle_sets,
)
from shoptrail.llm.tiles import Tiling
from shoptrail.operators.joins import join_dimension
from shoptrail.workspace import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SKETCH_SCHEMA = (
    "n_shingles bigint, digest_high bigint, digest_low bigint, signature binary"
)
_SHINGLES_SCHEMA = "shingles array<bigint>, checksum bigint"
_EQUIVALENCE_KEY = ["neighbourhood", "n_shingles", "n_shared", "shared_checksum"]


def _compute_sketches(width: int, forest: LshForest, texts: pa.Array) -> Columns:
    shingles, bounds = shingle_sets(texts, width)
    signatures = packed(forest.signatures(shingles, bounds), np.arange(len(bounds)))
    return {"n_shingles": np.diff(bounds), "signature": signatures} | dict(
        zip(_DIGEST_COLUMNS, set_digests(shingles, bounds))
    )


def _build_shingle_lists(width: int, texts: pa.Array) -> Columns:
    shingles, bounds = shingle_sets(texts, width)
    signed = shingles.view(np.int64)
    return {
        "shingles": to_list_array(signed, bounds),
        "checksum": np.bitwise_xor.reduceat(signed, bounds[:-1]),
    }


def _deduplicate_by_id(df: DataFrame, order_by: Column | str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(order_by))
    ranked = df.filter("doc_id IS NOT NULL").select(
        struct("*").alias("row"), row_number.alias("place")
    )
    return ranked.filter("place = 1").select("row.*")


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, without normalisation. Each link is found with probability at
    least ``target_recall`` and verified against the 64-bit hashes of all shingles. A text with fewer words is a single
    shingle. A null or empty text has no shingles and no links. Texts are never truncated. Rows with a null id are
    excluded, and duplicate ids keep only the text with the lowest hash. Other columns are ignored, and an empty input
    returns an empty result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 24
    block_sets: int = 512

    @property
    def _forest(self) -> LshForest:
        return LshForest(self.threshold, self.target_recall, self.trees)

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document sketches, and the digest, ``set_id`` and ``copies`` of each distinct non-empty set."""
        texts = select_texts(docs).withColumn("variant", xxhash64("text"))
        sketches = map_column(
            texts,
            "text",
            partial(_compute_sketches, self.shingle_words, self._forest),
            _SKETCH_SCHEMA,
        )
        sketches = materialize(_deduplicate_by_id(sketches, "variant"), "sketches")
        by_set = sketches.filter("n_shingles > 0").groupBy(*_DIGEST_COLUMNS)
        return sketches, materialize(
            by_set.agg(F.min("doc_id").alias("set_id"), count("*").alias("copies")),
            "sets",
        )

    def _hopeful(self, shingled: DataFrame) -> DataFrame:
        """Keep the sets whose Jaccard upper bound, ``n_shared / n_shingles``, meets the threshold.

        ``n_shared`` counts the shingles that also occur in another set, and ``shared_checksum`` identifies them.
        """
        exploded = shingled.select("set_id", explode("shingles").alias("shingle"))
        shingle_counts = exploded.groupBy("shingle").agg(
            F.min("set_id").alias("set_id"), count("*").alias("holders")
        )
        unique_by_set = shingle_counts.filter("holders = 1").groupBy("set_id")
        unique_by_set = unique_by_set.agg(
            count("*").alias("n_own"), bit_xor("shingle").alias("own_checksum")
        )
        shared_exprs = (
            "n_shingles - n_own AS n_shared",
            "checksum ^ own_checksum AS shared_checksum",
        )
        sets = (
            shingled.join(unique_by_set, "set_id", "left")
            .fillna(0)
            .selectExpr("set_id", "copies", "n_shingles", *shared_exprs)
        )
        return materialize(
            sets.filter(
                meets_jaccard_threshold(
                    self.threshold, col("n_shared"), col("n_shingles")
                )
            ),
            "hopeful",
        )

    def _neighbourhoods(
        self, docs: DataFrame, sketches: DataFrame, sets: DataFrame
    ) -> tuple[DataFrame, DataFrame, Tiling]:
        """Return the viable candidates with their ``neighbourhood``, their LSH nodes, and a tiling to compare them."""
        set_sketches = sketches.withColumnRenamed("doc_id", "set_id").join(
            sets.select("set_id", "copies"), "set_id"
        )
        nodes = materialize(self._forest.nodes(set_sketches), "nodes")
        candidates = set_sketches.join(nodes, "set_id", "left_semi").selectExpr(
            "set_id AS doc_id", "copies", "n_shingles"
        )
        texts = _deduplicate_by_id(
            select_texts(docs).join(candidates, "doc_id"), xxhash64("text")
        )
        shingled = map_column(
            texts,
            "text",
            partial(_build_shingle_lists, self.shingle_words),
            _SHINGLES_SCHEMA,
        )
        shingled = materialize(
            shingled.withColumnRenamed("doc_id", "set_id"), "shingles"
        )

        viable_sets = self._hopeful(shingled)
        nodes = materialize(nodes.join(viable_sets, "set_id", "left_semi"), "nodes")
        star_edges = join_dimension(
            nodes, nodes.groupBy("node").agg(F.min("set_id").alias("lowest")), "node"
        )
        components = link_classes(
            star_edges.select("set_id", "lowest"), nodes.count()
        ).toDF("set_id", "neighbourhood")
        members = materialize(viable_sets.join(components, "set_id"), "members")
        return members, nodes, Tiling(shingled, self.threshold, self.block_sets)

    def _linked_sets(
        self, members: DataFrame, nodes: DataFrame, tiling: Tiling
    ) -> DataFrame:
        """Return each member's ``set_id``, number of ``links`` to documents in other sets, and ``component`` if any."""
        groups = members.groupBy(_EQUIVALENCE_KEY).agg(
            F.min("set_id").alias("set_id"), F.sum("copies").alias("copies")
        )
        groups = materialize(groups, "kinds")
        links = materialize(tiling.links(groups, nodes), "links")
        components = link_classes(
            links.select("set_id", "lowest"), links.count()
        ).withColumnRenamed("node", "set_id")
        external_links = (
            links.groupBy("set_id")
            .agg(F.sum("links").alias("links"))
            .join(components, "set_id", "left")
        )
        groups = groups.join(external_links, "set_id", "left").withColumnsRenamed(
            {"set_id": "kind_id", "copies": "kind_copies"}
        )

        matches_own_group = meets_jaccard_threshold(
            self.threshold, col("n_shared"), expr("2 * n_shingles - n_shared")
        )
        internal_links = when(
            matches_own_group, col("kind_copies") - col("copies")
        ).otherwise(0)
        return join_dimension(members, groups, _EQUIVALENCE_KEY).select(
            "set_id",
            (coalesce("links", lit(0)) + internal_links).alias("links"),
            coalesce("component", when(matches_own_group, col("kind_id"))).alias(
                "component"
            ),
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near duplicates and return each document's ``doc_id``, ``class_id``, ``n_links`` and ``set_id``.

        ``class_id`` is the lowest id in its connected component, ``n_links`` is the number of other documents directly
        linked to it, and ``set_id`` is the lowest id with an identical shingle set.
        """
        sketches, sets = self._distinct_sets(docs)
        linked = self._linked_sets(*self._neighbourhoods(docs, sketches, sets))
        return join_dimension(
            sketches.select("doc_id", *_DIGEST_COLUMNS),
            sets.join(linked, "set_id", "left"),
            _DIGEST_COLUMNS,
            "left",
        ).select(
            "doc_id",
            coalesce("component", "set_id", "doc_id").alias("class_id"),
            expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
            coalesce("set_id", "doc_id").alias("set_id"),
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return one row per linked pair of distinct sets: ``set_id``, the higher ``other_set_id``, ``similarity``."""
        members, nodes, tiling = self._neighbourhoods(docs, *self._distinct_sets(docs))
        return tiling.pairs(members, nodes)


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate class, with all its columns. Rows with a null id are all kept."""
    representatives = docs.join(
        join.classes(docs).filter("doc_id = class_id").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    deduplicated = _deduplicate_by_id(
        representatives, xxhash64(coalesce("text", lit("")))
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin().classes(read_corpus(spark, data_dir))
