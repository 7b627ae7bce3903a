"""Test model outputs against exact solutions and held-out data."""

from collections import Counter, defaultdict
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest

from shoptrail.operators.clustering import with_clusters
from shoptrail.plans.products.browse_rank import product_browse_rank
from shoptrail.plans.products.recommendations import product_recommendations
from shoptrail.plans.sessions.payment_model import (
    session_examples,
    session_pay_prediction,
)
from shoptrail.plans.users.profiles import user_segments
from shoptrail.sources.actions import LIST_COLUMNS, read_actions
from shoptrail.sources.tables import read_table
from shoptrail.twins import build_reference_sql
from tests.comparing import assert_rows, collect_sorted_rows, run_sql
from tests.shop import NOON, action, at

SPLIT_DATE = "2019-11-24"


def test_browse_rank_matches_exact_pagerank(spark, data_dir):
    actions = run_sql(build_reference_sql("session_actions"), data_dir).to_pylist()
    get_click_fields = itemgetter("session_id", "user_id", "ts", "click_product_id")
    clicks = sorted(get_click_fields(row) for row in actions if row["is_click"])
    counts = Counter(click[3] for click in clicks)
    index = {product: position for position, product in enumerate(counts)}
    weights = np.zeros((len(index), len(index)))
    for click, next_click in pairwise(clicks):
        if click[:2] == next_click[:2] and click[3] != next_click[3]:
            weights[index[next_click[3]], index[click[3]]] += 1
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / np.maximum(weights.sum(axis=0), 1),
        np.ones(len(index)),
    )

    actual = {
        product: rest
        for product, *rest in collect_sorted_rows(product_browse_rank(spark, data_dir))
    }
    assert actual == {
        product: [
            counts[product],
            pytest.approx(ranks[position] / ranks.sum(), rel=1e-3),
        ]
        for product, position in index.items()
    }


def _best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest cost across many randomly initialized k-means runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(25):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            centroids = np.array(
                [points[nearest == label].mean(axis=0) for label in np.unique(nearest)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segments_are_near_optimal_and_deterministic(spark, data_dir):
    segments_df = user_segments(spark, data_dir)
    counts_sql = """SELECT user_id, count(*) FILTER (search_keyword <> ''), count(*) FILTER (click_product_id <> -1),
                       count(*) FILTER (order_product_ids <> ''), count(*) FILTER (pay_product_ids <> '')
                FROM user_visit_action GROUP BY user_id"""
    assert_rows(
        segments_df.drop("segment"), collect_sorted_rows(run_sql(counts_sql, data_dir))
    )

    users = np.array(collect_sorted_rows(segments_df))
    points = np.log1p(users[:, 1:5])
    segments = users[:, 5]
    assert set(segments) == set(range(5))
    distances = (
        (
            points[:, None]
            - [points[segments == label].mean(axis=0) for label in range(5)]
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances[
        np.arange(len(points)), segments
    ].sum() <= 1.05 * _best_kmeans_cost(points, 5)
    assert_rows(user_segments(spark, data_dir), users.tolist())


def test_small_groups_of_highly_active_users_form_separate_clusters(spark):
    rng = np.random.default_rng(0)
    dense_points = np.repeat(rng.uniform(0, 2, (6000, 4)), 2, axis=0)
    outlier_offsets = 12 * np.eye(4)
    points = np.vstack(
        [
            dense_points,
            *(offset + rng.uniform(0, 2, (120, 4)) for offset in outlier_offsets),
        ]
    )
    df = spark.createDataFrame(pd.DataFrame(points, columns=list("abcd")))
    clustered_pdf = with_clusters(
        df, [df[name] for name in df.columns], 5, seed=1
    ).toPandas()
    assert sorted(clustered_pdf.groupby("cluster").size()) == [
        120,
        120,
        120,
        120,
        12_000,
    ]


def test_fewer_distinct_users_than_segments(spark, shop):
    actions = [action(None, user, None) for user in range(3)] + [
        action(None, 3, None, click_product_id=1)
    ]
    segments_df = user_segments(spark, shop(user_visit_action=actions))
    assert_rows(
        segments_df.select("user_id", "segment"), [(0, 0), (1, 0), (2, 0), (3, 1)]
    )


def _area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_payment_model_on_held_out_sessions(spark, sample_dir):
    holdout_sql = f"""SELECT session_id, user_id, bool_or(is_pay) AS paid,
                          count(*) FILTER (coalesce({", ".join(LIST_COLUMNS)}) IS NULL) AS views
                   FROM ({build_reference_sql("session_actions")}) GROUP BY ALL HAVING min(ts) >= '{SPLIT_DATE}'"""
    holdout = run_sql(holdout_sql, sample_dir).to_pandas()
    predictions = session_pay_prediction(spark, sample_dir).toPandas()
    joined = holdout.merge(predictions)

    assert len(joined) == len(holdout) == len(predictions)
    assert (
        _area_under_curve(joined.pay_probability, joined.paid)
        >= _area_under_curve(joined.views, joined.paid) - 0.02
    )
    assert joined.pay_probability.mean() == pytest.approx(joined.paid.mean(), abs=0.05)


def test_payment_predictors_ignore_orders_and_payments(spark, shop):
    clicks = [
        action(session, 1, at(second), click_product_id=1)
        for session in "ab"
        for second in (0, 9)
    ]
    purchases = [
        action("a", 1, at(99), pay_product_ids="1", search_keyword="x"),
        action("a", 1, at(-9), order_category_ids=""),
    ]
    data_dir = shop(user_visit_action=clicks + purchases)
    examples = session_examples(
        read_actions(spark, data_dir), read_table(spark, data_dir, "user_info")
    ).collect()
    assert {example.paid for example in examples} == {True, False}
    assert examples[0].predictors == examples[1].predictors


@pytest.mark.parametrize(
    ("earlier_lists", "share"), [([], 0.0), ([None, ""], 0.0), (["1"], 1.0)]
)
def test_payment_model_with_empty_or_single_class_training_data(
    spark, shop, earlier_lists, share
):
    train_actions = [
        action("old", 1, "2019-11-23 23:59:59", pay_product_ids=paid_ids)
        for paid_ids in earlier_lists
    ]
    data_dir = shop(user_visit_action=[*train_actions, action("new", 2, NOON)])
    assert_rows(session_pay_prediction(spark, data_dir), [("new", 2, False, share)])


def _clicked_products_by_user(data_dir: str, comparison: str) -> dict[int, set[int]]:
    sql = f"""SELECT user_id, list(click_product_id) FROM user_visit_action
              WHERE click_product_id <> -1 AND action_date {comparison} '{SPLIT_DATE}' GROUP BY user_id"""
    return {
        user: set(products)
        for user, products in collect_sorted_rows(run_sql(sql, data_dir))
    }


def _recommendations_by_user(
    spark, data_dir: str, **options
) -> dict[int, list[tuple[int, float]]]:
    recommendations = defaultdict(list)
    for user, rank, product, score in sorted(
        collect_sorted_rows(product_recommendations(spark, data_dir, **options))
    ):
        recommendations[user].append((product, score))
        assert rank == len(recommendations[user])
    return recommendations


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    train = _clicked_products_by_user(data_dir, "<")
    sql = f"""SELECT click_product_id, max(click_category_id) FROM user_visit_action
              WHERE action_date < '{SPLIT_DATE}' GROUP BY click_product_id"""
    category = dict(collect_sorted_rows(run_sql(sql, data_dir)))
    popularity = Counter(product for products in train.values() for product in products)
    category_popularity = Counter(
        category[product] for product in popularity.elements()
    )
    prior = 7 / popularity.total()

    actual = _recommendations_by_user(spark, data_dir, prior_clicks=7.0)
    for user, products in train.items():
        affinity = Counter(category[product] for product in products)
        scores = {
            product: user_count
            * (
                prior
                + affinity[category[product]] / category_popularity[category[product]]
            )
            for product, user_count in popularity.items()
            if product not in products
        }
        assert [score for _, score in actual[user]] == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )
        assert dict(actual[user]) == pytest.approx(
            {product: scores[product] for product, _ in actual[user]}
        )


def test_recommendations_predict_held_out_clicks(spark, sample_dir):
    train = _clicked_products_by_user(sample_dir, "<")
    holdout = _clicked_products_by_user(sample_dir, ">=")
    popularity = Counter(product for products in train.values() for product in products)
    popular = [product for product, _ in popularity.most_common()]
    actual = _recommendations_by_user(spark, sample_dir)
    returning_users = train.keys() & holdout.keys()

    hits = sum(
        any(product in holdout[user] for product, _ in actual[user])
        for user in returning_users
    )
    baseline = {
        user: [product for product in popular if product not in train[user]][:10]
        for user in returning_users
    }
    assert hits >= 0.9 * sum(
        not holdout[user].isdisjoint(baseline[user]) for user in returning_users
    )
    personalized = [
        user
        for user in returning_users
        if [product for product, _ in actual[user]] != baseline[user]
    ]
    assert len(personalized) > len(returning_users) / 2
