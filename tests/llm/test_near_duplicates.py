import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm.lsh_forest import LshForest
from shoptrail.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_classes,
)
from shoptrail.llm.ragged import packed
from shoptrail.llm.shingle_sets import tile_links
from shoptrail.llm.tiles import Tiling
from shoptrail.runtime import default_settings
from tests.comparing import assert_rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_words,
    collect_records,
    split_words,
)


def get_shingles(text):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force(rows):
    """Return the expected near-duplicate class rows and the similar pairs of distinct shingle sets."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in sorted(rows)}
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    classes, n_links, pairs = {doc_id: doc_id for doc_id in shingle_sets}, Counter(), []
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        union = len(left_set) + len(right_set) - overlap
        if overlap and 5 * overlap >= 4 * union:
            n_links.update((left_id, right_id))
            low, high = sorted((classes[left_id], classes[right_id]))
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
            if (min_id_by_set[left_set], min_id_by_set[right_set]) == (
                left_id,
                right_id,
            ):
                pairs.append((left_id, right_id, overlap / union))
    return [
        (i, classes[i], n_links[i], min_id_by_set.get(shingles, i))
        for i, shingles in shingle_sets.items()
    ], pairs


def generate_near_duplicate_rows():
    """Generate exact duplicates, clustered and chained near duplicates, pairs at the threshold, and a shared passage."""
    rng = random.Random(0)
    base = generate_words(rng, 120)
    chain = generate_words(rng, 200)
    passage = generate_words(rng, 60)
    borderline = generate_words(rng, 54)
    texts = [base] * 12 + [chain[start : start + 100] for start in range(0, 100, 8)]
    texts += [
        [word if rng.random() > 0.015 else f"{word}{n}" for word in base]
        for n in range(60)
    ]
    texts += [passage + generate_words(rng, 20) for _ in range(40)]
    texts += [
        borderline,
        borderline[:44],
        borderline[11:],
        ["two", "words"],
        ["two", "words"],
        ["two"],
        ["Two", "words"],
    ]
    ids = rng.sample(range(-20, 1000), len(texts))
    return [
        (doc_id, rng.choice([" ", "\n"]).join(words))
        for doc_id, words in zip(ids, texts)
    ] + edge_case_rows()


def create_neighbourhood_df(spark, shingle_sets):
    rows = [
        (set_id, 0, len(shingles), 1, list(shingles))
        for set_id, shingles in enumerate(shingle_sets)
    ]
    schema = "set_id bigint, neighbourhood bigint, n_shingles bigint, copies bigint, shingles array<bigint>"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def rows_in_tiles(spark, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)

    def tile_links_spy(tile, threshold):
        row_count.add(len(tile))
        return tile_links(tile, threshold)

    monkeypatch.setattr("shoptrail.llm.tiles.tile_links", tile_links_spy)
    return row_count


def test_classes_match_brute_force(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.link_classes.LINKS_PER_BATCH", 40)
    rows = generate_near_duplicate_rows()
    assert_rows(
        JaccardJoin(block_sets=8).classes(documents(spark, rows)), brute_force(rows)[0]
    )


def test_templates_and_dense_clusters_match_brute_force(spark):
    rng = random.Random(1)
    form = generate_words(rng, 60)
    letter = generate_words(rng, 110)
    report = generate_words(rng, 150)
    # Filled-in forms are connected only through the blank template; letters also match each other directly.
    texts = [form] + [
        form + [f"field{n}-{position}" for position in range(9)] for n in range(15)
    ]
    texts += [
        [*letter[: 20 * (n % 3)], f"name{n % 25}", *letter[20 * (n % 3) :]]
        for n in range(90)
    ]
    texts += [
        report[head : 150 - tail]
        for head in range(0, 30, 3)
        for tail in range(0, 30, 3)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    assert_rows(
        JaccardJoin(block_sets=8).classes(documents(spark, rows)), brute_force(rows)[0]
    )


def test_core_radius_is_half_the_max_distance(spark):
    shingle_sets = [range(100)] * 5 + [range(90), range(10, 100), range(89), range(112)]
    sets_df = create_neighbourhood_df(spark, shingle_sets)
    marked_df = Tiling(sets_df, threshold=0.8, block_sets=2).mark_cores(
        sets_df.drop("shingles")
    )
    assert sorted(
        row["set_id"] for row in collect_records(marked_df.filter("NOT in_core"))
    ) == [7, 8]


def test_long_chain_avoids_all_pairs_comparison(spark, rows_in_tiles):
    words = generate_words(random.Random(2), 3300)
    rows = [
        (start * 7 % 3203, " ".join(words[start : start + 100]))
        for start in range(0, 3200, 8)
    ]
    assert_rows(
        JaccardJoin(block_sets=4).classes(documents(spark, rows)), brute_force(rows)[0]
    )
    assert len(rows) < rows_in_tiles.value < 40 * len(rows)


def test_chain_connected_to_core_counts_each_link_once(
    spark, no_broadcast, rows_in_tiles
):
    starts = [0] * 130 + list(range(8, 968, 8))
    sets_df = create_neighbourhood_df(
        spark, [range(start, start + 100) for start in starts]
    )
    node_rows = [
        ((start + 16 * tree) // 32 * 2 + tree, n)
        for n, start in enumerate(starts)
        for tree in (0, 1)
    ]
    nodes_df = spark.createDataFrame(node_rows, "node bigint, set_id bigint")
    links_df = Tiling(sets_df, threshold=0.8, block_sets=8).links(
        sets_df.drop("shingles"), nodes_df
    )
    assert_rows(
        links_df.groupBy("set_id").sum("links"),
        enumerate([130] * 130 + [131] + [2] * 118 + [1]),
    )
    assert rows_in_tiles.value < 4 * len(starts)


def test_pairs_match_brute_force(spark):
    rows = generate_near_duplicate_rows()
    assert_rows(
        JaccardJoin(block_sets=16).pairs(documents(spark, rows)), brute_force(rows)[1]
    )


def test_forest_meets_expected_recall_when_nodes_span_batches(spark):
    forest = LshForest(threshold=0.8, target_recall=0.9, trees=6)
    elements = np.random.default_rng(0).integers(0, 2**64, (500, 100), np.uint64)
    threshold_pairs = np.stack([elements[:, :90], elements[:, 10:]], axis=1).ravel()
    signatures = packed(
        forest.signatures(threshold_pairs, np.arange(1001) * 90), np.arange(1001)
    )
    sets_df = spark.createDataFrame(
        pa.table({"set_id": np.arange(1000), "signature": signatures})
    )

    def measure_recall():
        nodes_by_set = defaultdict(set)
        for row in collect_records(forest.nodes(sets_df)):
            nodes_by_set[row["set_id"]].add(row["node"])
        return np.mean(
            [
                bool(nodes_by_set[set_id] & nodes_by_set[set_id + 1])
                for set_id in range(0, 1000, 2)
            ]
        )

    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        split_node_recall = measure_recall()
    assert split_node_recall == pytest.approx(forest.recall(5), abs=0.04)
    assert measure_recall() == pytest.approx(forest.recall(3), abs=0.02)


def test_forest_rejects_unreachable_target_recall():
    with pytest.raises(ValueError):
        LshForest(threshold=0.5, target_recall=0.99, trees=2)


def test_deduplication_keeps_one_row_per_class_and_all_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "a  b"),
        (None, "a b"),
        (None, "a b"),
        (8, None),
        (9, None),
        (2, "x"),
        (2, "y"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        row["doc_id"] for row in collect_records(deduplicated_df)
    ) == Counter([2, 5, 8, 9, None, None])


def test_empty_table(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_classes_on_sample_corpus(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    assert_rows(
        near_duplicate_classes(spark, sample_dir),
        brute_force(zip(table["doc_id"], table["text"]))[0],
    )
