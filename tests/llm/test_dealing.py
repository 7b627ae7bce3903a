from collections import Counter

import numpy as np
from pyspark.sql.functions import create_map, lit

from shoptrail.llm.corpus import select_texts
from shoptrail.llm.dealing import ROW_HASH, with_row_hash
from shoptrail.llm.shards import ShardedCorpus
from tests.llm.samples import documents, collect_records

UNIQUE_ROWS = [(number, f"text {number}") for number in range(200)]
DUPLICATE_ROWS = [(None, "the same")] * 1003 + [(7, None)] * 95


def collect_draws(df, group_weight):
    hashed_df, total_weight = with_row_hash(df, lit(1), group_weight)
    return (
        Counter(tuple(row.values()) for row in collect_records(hashed_df)),
        total_weight,
    )


def test_duplicate_rows_are_preserved_and_salted_into_small_groups(spark):
    df = documents(spark, UNIQUE_ROWS + DUPLICATE_ROWS).select("doc_id", "text")
    group_counts, total_weight = collect_draws(df, 80)
    assert total_weight == len(UNIQUE_ROWS + DUPLICATE_ROWS)
    assert Counter(row[:2] for row in group_counts.elements()) == Counter(
        UNIQUE_ROWS + DUPLICATE_ROWS
    )
    assert max(group_counts.values()) == 10
    assert collect_draws(df.repartition(3), 80)[0] == group_counts


def test_row_hash_is_unaffected_by_duplicates_of_other_rows(spark):
    without_duplicates, with_duplicates = (
        collect_draws(select_texts(documents(spark, rows)), 80)[0]
        for rows in (UNIQUE_ROWS, UNIQUE_ROWS + DUPLICATE_ROWS)
    )
    assert without_duplicates <= with_duplicates


def test_row_hash_handles_map_columns_and_empty_tables(spark):
    df = spark.range(30).select(create_map(lit("a"), lit(1)).alias("tags"))
    hashed_rows = collect_records(with_row_hash(df, lit(1), 80)[0])
    assert sorted(Counter(row[ROW_HASH] for row in hashed_rows).values()) == [
        10,
        10,
        10,
    ]
    assert collect_draws(df.limit(0), 80) == (Counter(), 0)


def test_duplicate_rows_do_not_skew_shards(spark):
    corpus = ShardedCorpus(
        select_texts(documents(spark, UNIQUE_ROWS + DUPLICATE_ROWS)), shard_bytes=4000
    )
    shard_sizes = collect_records(
        corpus.per_document(
            lambda shard: {"n": np.full(len(shard), len(shard))}, "n bigint", []
        )
    )
    assert len(shard_sizes) == len(UNIQUE_ROWS + DUPLICATE_ROWS)
    assert max(row["n"] for row in shard_sizes) < 250
