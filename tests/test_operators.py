"""Test the operators against plain Python reference implementations on skewed inputs."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise, permutations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from shoptrail.operators import joins, partitions
from shoptrail.operators.components import connected_components
from shoptrail.operators.cooccurrence import top_partners
from shoptrail.operators.expansion import expand_range, repeat_rows
from shoptrail.operators.frequent import prune_counts
from shoptrail.operators.paths import frequent_paths
from shoptrail.operators.random_walk import compute_pagerank
from shoptrail.operators.ranking import (
    max_rows_per_group,
    with_global_row_number,
    zip_by_row_number,
)
from shoptrail.operators.sequences import (
    consecutive_steps,
    attribute_to_latest_label,
    count_funnel_stages,
    with_next_event,
)
from shoptrail.runtime import get_shuffle_partitions, shuffling_into
from tests.comparing import assert_rows
from tests.measuring import stages_run


@pytest.fixture
def frame(spark):
    def create_df(rows, schema: str):
        column_names = [column.split()[0] for column in schema.split(", ")]
        return spark.createDataFrame(
            pd.DataFrame(list(rows), columns=column_names, dtype=object), schema
        )

    return create_df


@pytest.fixture
def events() -> list[tuple[int, int, int]]:
    """Return (key, second, item) rows with many ties, duplicates, and times around slice boundaries and the epoch."""
    rng = random.Random(1)
    seconds = [
        hour * 3600 + offset
        for hour in (-1, 0, 1, 2, 7)
        for offset in (-1, 0, 1, 1799, 1800)
    ]
    return [
        (max(rng.randrange(-20, 40), 0), rng.choice(seconds), rng.randrange(4))
        for _ in range(400)
    ]


EVENTS_SCHEMA = "key bigint, second bigint, item bigint"


def _largest_partition_share(df) -> float:
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(frame, no_broadcast, how):
    rows = (
        [(7, 0)] * 600
        + [(8, 0)] * 300
        + [(None, 1)] * 50
        + [(key, 2) for key in range(20)]
    )
    fact_df = frame(rows, "key int, fact int")
    dim_df = frame(
        [(7, "a"), (7, "b"), (1, "c"), (None, "d"), (2**40, "e")],
        "key bigint, name string",
    )
    assert_rows(
        joins.join_dimension(fact_df, dim_df, "key", how),
        fact_df.join(dim_df, "key", how).collect(),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, no_broadcast, no_adaptive
):
    fact_df = spark.range(0, 40_000, numPartitions=40).selectExpr(
        "if(id % 10 = 0, id, 7) AS key"
    )
    assert (
        _largest_partition_share(
            joins.join_dimension(fact_df, spark.range(40_000).toDF("key"), "key")
        )
        < 0.45
    )


def test_only_small_tables_are_broadcast(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**9))


def test_join_with_duplicates_preserves_multiplicity(frame):
    left_df = frame(
        [("a", 1)] * 3 + [("a", None), ("b", 2), (None, 3)], "name string, age int"
    )
    right_df = frame([("a", 0)] * 2 + [("c", 1), (None, 1)], "name string, sex int")
    assert_rows(
        joins.join_with_duplicates(left_df, right_df, "name"),
        [("a", 1, 0)] * 6 + [("a", None, 0)] * 2,
    )


def test_report_grid_spans_multiple_tiles(spark, no_broadcast):
    grid_df = joins.build_report_grid(
        spark.range(3).toDF("down"), spark.range(4500).toDF("across")
    )
    assert_rows(grid_df, product(range(3), range(4500)))


def test_range_expansion_is_complete_and_distributed(frame):
    bounds = [("a", -2, 1), ("empty", 3, 2), ("unknown", None, 2), ("long", 1, 20_001)]
    ranges_df = frame(bounds, "name string, low int, high int")
    expected = [("a", n) for n in range(-2, 2)] + [
        ("long", n) for n in range(1, 20_002)
    ]
    assert_rows(expand_range(ranges_df, "low", "high", "n"), expected)
    assert (
        _largest_partition_share(
            repeat_rows(frame([("x", 200_000)], "name string, copies int"), "copies")
        )
        < 0.6
    )


def test_global_row_number_has_no_gaps_and_splits_ties_across_partitions(
    spark, no_adaptive
):
    skewed_df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "if(id % 3 > 0, 5, -id) AS value"
    )
    numbered_df = with_global_row_number(skewed_df, ["value"], "n")
    values = sorted(5 if number % 3 else -number for number in range(9000))
    assert [tuple(row) for row in numbered_df.collect()] == list(enumerate(values, 1))
    assert _largest_partition_share(numbered_df) < 0.45


def test_zip_pads_with_nulls_and_max_rows_keeps_ties(spark):
    zipped_df = zip_by_row_number(
        spark.range(1, 4).toDF("a"), ["a"], spark.range(5, 7).toDF("b"), [desc("b")]
    )
    assert_rows(zipped_df, [(1, 1, 6), (2, 2, 5), (3, 3, None)])
    scores_df = spark.sql(
        "VALUES (1, 'a', -1), (1, 'b', -1), (1, 'c', -2), (2, 'd', 0) AS t(year, name, score)"
    )
    assert_rows(
        max_rows_per_group(scores_df, ["year"], "score").select("name"), ["a", "b", "d"]
    )


def test_resize_and_profile_partitions(spark):
    df = spark.range(1, 33, numPartitions=4)
    assert [
        partitions.partition_count(partitions.resize_partitions(df, count))
        for count in (3, 6)
    ] == [3, 6]
    assert_rows(
        partitions.partition_profile(partitions.resize_partitions(df, 2), "id"),
        [(0, 16, 1, 16), (1, 16, 17, 32)],
    )
    partitioned_df = partitions.resize_partitions(
        df.selectExpr("id % 5 AS key"), 3, "key"
    )
    assert partitioned_df.select("key", spark_partition_id()).distinct().count() == 5


def test_partition_sizing_falls_back_to_row_count_when_size_is_unknown(
    spark, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    df = spark.createDataFrame(spark.range(95).rdd, "id bigint")
    assert [partitions.partitions_for_scan(df.limit(count)) for count in (3, 95)] == [
        4,
        10,
    ]


@pytest.mark.parametrize("chosen", ["3", None])
def test_shuffle_partition_override_restores_session_config(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    session.conf.unset(config_key)
    if chosen:
        session.conf.set(config_key, chosen)
    with pytest.raises(RuntimeError, match="stopped"), shuffling_into(session, 7):
        assert get_shuffle_partitions(session) == 7
        raise RuntimeError("stopped")
    assert session.conf.get(config_key, None) == chosen


@pytest.mark.parametrize("slice_seconds", [1, 3600])
def test_consecutive_steps(frame, events, slice_seconds):
    counts = Counter(events)
    expected = []
    for (key, second, item), (next_key, next_second, next_item) in pairwise(
        [*sorted(counts), (None, 0, 0)]
    ):
        next_step = (
            (next_item, next_second - second) if next_key == key else (None, None)
        )
        expected.append((item, counts[key, second, item], *next_step))
    assert_rows(
        consecutive_steps(frame(events, EVENTS_SCHEMA), ["key"], "item", slice_seconds),
        expected,
    )


def test_events_are_attributed_to_latest_label(frame, events):
    expected = Counter()
    for key, second, _ in events:
        if prior_labels := [
            (ts, item)
            for k, ts, item in events
            if k == key and ts <= second and item < 2
        ]:
            expected[max(prior_labels)[1]] += 1
    label = when(col("item") < 2, col("item"))
    attributed_df = attribute_to_latest_label(
        frame(events, EVENTS_SCHEMA), ["key"], label, {"events": lit(True)}
    )
    assert_rows(attributed_df.groupBy("label").sum("events"), expected.items())


def test_funnel_stages_are_reached_in_order(frame, events):
    start_times, stage_counts = {}, Counter()
    for key, second, item in sorted(events):
        start_times.setdefault(key, second)
        stage_counts[key] += item == stage_counts[key]
    actual = count_funnel_stages(
        frame(events, EVENTS_SCHEMA),
        ["key"],
        [col("item") == stage for stage in range(4)],
    )
    assert_rows(
        actual, [(key, start_times[key], stage_counts[key]) for key in start_times]
    )


def test_next_event_within_time_window(frame, events):
    probes, targets = events[:300], events[300:]
    expected = []
    for key, second, item in probes:
        if candidate_times := [
            ts for k, ts, _ in targets if k == key and 0 <= ts - second <= 3600
        ]:
            expected.append((key, second, item, min(candidate_times)))
    assert_rows(
        with_next_event(
            frame(probes, EVENTS_SCHEMA), frame(targets, EVENTS_SCHEMA), "key", 3600
        ),
        expected,
    )


def test_connected_components_of_long_chain_and_star_graph(frame):
    chain = random.Random(2).sample(range(-100, 200), 300)
    star_edges = [(5000, leaf) for leaf in range(1000, 1200)]
    edges = [*pairwise(chain), *star_edges, (7000, 7000), (8001, 8000), (8000, 8001)]
    expected = [(node, -100) for node in range(-99, 200)] + [
        (node, 1000) for node in [*range(1001, 1200), 5000]
    ]
    assert_rows(
        connected_components(frame(edges, "one bigint, other bigint")),
        [*expected, (8001, 8000)],
    )


@pytest.mark.parametrize("links_per_lane", [1, 1000])
def test_pagerank_converges_to_exact_solution(frame, monkeypatch, links_per_lane):
    monkeypatch.setattr(
        "shoptrail.operators.random_walk.LINKS_PER_LANE", links_per_lane
    )
    # The graph has a closed cycle, a hub, a dangling node and an isolated node.
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 1),
        (2, 3, 9),
        (3, 4, 1),
        *((leaf, 2, leaf) for leaf in range(5, 29)),
    ]
    num_nodes = 30
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[target, source] = weight
    transitions /= np.maximum(transitions.sum(axis=0), 1)
    ranks = np.linalg.solve(np.eye(num_nodes) - 0.85 * transitions, np.ones(num_nodes))

    nodes_df = frame([(node,) for node in range(num_nodes)], "node bigint")
    scores = dict(
        compute_pagerank(
            nodes_df, frame(edges, "source bigint, target bigint, weight bigint")
        ).collect()
    )
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        ranks / ranks.sum(), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("bulk_items", [1, 5, 1000])
def test_top_partners_are_independent_of_bulk_threshold(frame, bulk_items):
    rng = random.Random(3)
    baskets = [rng.choices(range(40), k=rng.randrange(5)) for _ in range(80)]
    baskets += [list(range(10, 70))] * 2 + [
        list(range(30, 90)),
        list(range(0, 90, 3)),
        list(range(200, 230)),
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(set(basket), 2)
    )
    expected, ranks = [], Counter()
    for (item, partner), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        if ranks[item] <= 3:
            expected.append((item, partner, count, ranks[item]))
    baskets_df = frame(
        [(basket,) for basket in [*baskets, None]], "items array<bigint>"
    )
    assert_rows(top_partners(baskets_df, 3, bulk_items), expected)


def test_large_baskets_are_not_expanded_into_pairs(spark):
    baskets_df = spark.sql(
        "VALUES (sequence(1L, 60000L)), (sequence(30001L, 90000L)) AS baskets(items)"
    )
    counts_df = top_partners(baskets_df, 1).groupBy("partner", "baskets").count()
    assert_rows(
        counts_df,
        [
            (1, 1, 29_999),
            (2, 1, 1),
            (30_001, 2, 29_999),
            (30_002, 2, 1),
            (30_001, 1, 30_000),
        ],
    )


def test_prune_counts_subtracts_largest_count_beyond_capacity(frame):
    counts_df = frame([("a", 9), ("b", 4), ("c", 4), ("d", 1)], "word string, n bigint")
    assert_rows(prune_counts(counts_df, "word", "n", 2), [("a", 5)])
    assert_rows(prune_counts(counts_df, "word", "n", 4), counts_df.collect())


@pytest.mark.parametrize("bulk_items", [10, 1000])
def test_pair_generation_for_overlapping_baskets_is_distributed(
    spark, frame, bulk_items
):
    rng = random.Random(5)
    baskets_df = frame(
        [(rng.sample(range(300), 150),) for _ in range(16)], "items array<bigint>"
    )
    with stages_run(spark) as stages:
        top_partners(baskets_df, 1, bulk_items).collect()
    n_pairs, n_tasks = max(
        (stage.shuffleWriteRecords() + stage.outputRecords(), stage.numTasks())
        for stage in stages
    )
    assert n_pairs > 50_000 and n_tasks == 4


@pytest.mark.parametrize("segment_events", [3, 1024])
def test_frequent_paths_of_any_length(frame, events, monkeypatch, segment_events):
    monkeypatch.setattr("shoptrail.operators.paths.SEGMENT_EVENTS", segment_events)
    events += [
        (key, second, second * second % 5)
        for key in (100, 101, 102)
        for second in range(14)
    ]
    sequences = [
        [item for *_, item in steps]
        for _, steps in groupby(sorted(events), lambda event: event[0])
    ]
    supports = Counter(
        path
        for seq in sequences
        for path in {tuple(seq[a : b + 1]) for a, b in combinations(range(len(seq)), 2)}
    )
    expected = [
        (list(path), support)
        for path, support in supports.items()
        if 100 * support >= 6 * len(sequences)
    ]
    assert max(len(path) for path, _ in expected) == 14
    assert_rows(
        frequent_paths(frame(events, EVENTS_SCHEMA), ["key"], "item", percent=6),
        expected,
    )
