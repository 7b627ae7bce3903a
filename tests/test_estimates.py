"""Check that sampled and approximate jobs match the exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from shoptrail.plans.sessions.rollup import session_length_quantiles_approx
from shoptrail.plans.traffic.volumes import action_random_sample, daily_visitors_approx
from shoptrail.sources.actions import read_actions
from shoptrail.streaming.ads.counts import ad_reach_approx_stream
from shoptrail.streaming.words.monitors import frequent_words_approx
from shoptrail.twins import build_reference_sql
from tests.comparing import collect_sorted_rows, run_sql


def _approx(exact: int):
    return pytest.approx(exact, rel=0.05, abs=3)


def test_random_sample(spark, sample_dir):
    population = Counter(collect_sorted_rows(read_actions(spark, sample_dir)))
    sample = collect_sorted_rows(action_random_sample(spark, sample_dir))
    assert Counter(sample) <= population
    assert abs(len(sample) - 0.01 * population.total()) <= 5 * math.sqrt(
        0.0099 * population.total()
    )
    assert collect_sorted_rows(action_random_sample(spark, sample_dir)) == sample


def test_daily_visitors(spark, data_dir):
    visitors_by_day = defaultdict(list)
    for day, *visitor in collect_sorted_rows(
        read_actions(spark, data_dir).select("action_date", "user_id", "session_id")
    ):
        visitors_by_day[day].append(visitor)
    expected, seen_users = [], set()
    for day, visitors in sorted(visitors_by_day.items()):
        users = {user for user, _ in visitors}
        sessions = {session for _, session in visitors if session}
        seen_users |= users
        expected.append(
            (
                day,
                len(visitors),
                _approx(len(users)),
                _approx(len(sessions)),
                _approx(len(seen_users)),
            )
        )
    assert (
        sorted(collect_sorted_rows(daily_visitors_approx(spark, data_dir))) == expected
    )


def test_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    for session in run_sql(build_reference_sql("whole_sessions"), data_dir).to_pylist():
        for measure in ("visit", "step"):
            lengths[session["start_time"].date(), measure].append(
                session[f"{measure}_length"]
            )
    actual = collect_sorted_rows(session_length_quantiles_approx(spark, data_dir))

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, pct) for key in lengths for pct in (50, 90, 99)
    )
    for day, measure, pct, count, estimate in actual:
        values = sorted(lengths[day, measure])
        assert count == len(values)
        acceptable = [
            value
            for rank, value in enumerate(values, 1)
            if abs(rank - count * pct / 100) <= count / 100 + 1
        ]
        assert estimate in acceptable


def test_ad_reach(spark, data_dir):
    users_by_ad = defaultdict(list)
    for click in run_sql(build_reference_sql("valid_clicks"), data_dir).to_pylist():
        users_by_ad[click["adid"]].append(click["user_id"])
    expected = [
        (adid, len(users), _approx(len(set(users))))
        for adid, users in sorted(users_by_ad.items())
    ]
    assert (
        sorted(collect_sorted_rows(ad_reach_approx_stream(spark, data_dir))) == expected
    )


def test_frequent_words(spark, data_dir):
    exact_counts = Counter(
        run_sql(build_reference_sql("stream_words"), data_dir)["word"].to_pylist()
    )
    total = exact_counts.total()
    actual = collect_sorted_rows(frequent_words_approx(spark, data_dir))

    assert {word for word, count in exact_counts.items() if count >= 0.002 * total} <= {
        word for word, _, _ in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert exact_counts[word] >= 0.001 * total
        assert 0 <= exact_counts[word] - estimate <= 0.0005 * total
