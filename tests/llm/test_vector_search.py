import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import vector_search
from shoptrail.llm.vector_search import (
    quantize_embeddings,
    nearest_embeddings,
    top_inner_products,
)
from shoptrail.runtime import get_shuffle_partitions
from tests.comparing import assert_matches_reference_sql, assert_rows
from tests.llm.samples import with_conflicting_columns
from tests.measuring import stages_run


def brute_force(rows, k, query_stride):
    valid_rows = [
        (i, x)
        for i, x in rows
        if None not in (i, x) and all(c is not None and abs(c) < 1e6 for c in x)
    ]
    vectors = [(i, [math.floor(256 * c) for c in x]) for i, x in valid_rows]
    result = []
    for query_id, query in {
        i: vector for i, vector in vectors if i % query_stride == 0
    }.items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, x)), i)
            for i, x in vectors
            if i != query_id
        )
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return result


def search(spark, rows, k, query_stride, block_size):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )
    vectors_df = quantize_embeddings(embeddings_df)
    return top_inner_products(
        vectors_df, vectors_df.filter(f"vec_id % {query_stride} = 0"), k, block_size
    )


@pytest.mark.parametrize(
    "spread, k, block_size", [(0.004, 5, 16), (0.3, 5, 4096), (5000.0, 20, 100)]
)
def test_matches_brute_force(spark, spread, k, block_size):
    rng = np.random.default_rng(k)
    rows = list(enumerate(rng.normal(0, spread, (300, 12)).tolist(), -20))
    rows += [(1000 + n, [spread] * 12) for n in range(150)]
    assert_rows(search(spark, rows, k, 10, block_size), brute_force(rows, k, 10))


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = list(
        enumerate(
            [[1.0, -0.001], [], [0.0, 0.0], [2.0], [1.0, 1.0, 1.0], *invalid_vectors]
        )
    )
    rows += [(None, [9.0, 9.0]), (20, [0.5, 0.5]), (20, [0.5, 0.5])]
    for block_size in (2, 100):
        assert_rows(search(spark, rows, 9, 1, block_size), brute_force(rows, 9, 1))


def test_handles_duplicate_rows_exceeding_block_size(spark):
    rows = [(vec_id, [vec_id / 10, 1.0]) for vec_id in range(30)] + [
        (41, [2.75, 1.0])
    ] * 200
    assert_rows(search(spark, rows, 5, 10, 32), brute_force(rows, 5, 10))


def test_queries_are_not_broadcast_or_replicated_per_block(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(0, 0.1, (2000, 16)).tolist()))
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        result_df = search(spark, rows, 1, 50, 40)
        with stages_run(spark) as stages:
            actual = result_df.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert sorted(map(tuple, actual)) == brute_force(rows, 1, 50)
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 500


@pytest.mark.parametrize("side_bytes", [8_000, 1 << 30])
@pytest.mark.parametrize(
    "centre, spread", [(0.0, 0.004), (0.0, 5000.0), (900_000.0, 0.01)]
)
def test_ranks_ties_and_close_scores_for_any_tile_size(
    spark, monkeypatch, side_bytes, centre, spread
):
    monkeypatch.setattr(vector_search, "TILE_SIDE_BYTES", side_bytes)
    rows = list(
        enumerate(np.random.default_rng(1).normal(centre, spread, (600, 6)).tolist())
    )
    assert_rows(search(spark, rows, 5, 3, 16), brute_force(rows, 5, 3))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 5, 50, 10).isEmpty()


def test_nearest_embeddings_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    result_df = nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result_df, brute_force(zip(table["vec_id"], table["embedding"]), 5, 50))
    assert_matches_reference_sql(result_df, "nearest_embeddings", sample_dir)
