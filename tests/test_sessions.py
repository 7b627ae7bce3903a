import json
import logging
from collections import Counter
from datetime import datetime

import pytest

from shoptrail.plans.sessions import selection
from shoptrail.plans.sessions.extraction import (
    session_random_extract,
    session_sample_actions,
)
from shoptrail.plans.sessions.ratios import (
    REPORT_TABLE,
    TAG_TABLES,
    session_ratio_by_tag,
    session_ratio_report,
)
from shoptrail.plans.sessions.rollup import session_packed_export, session_rollup
from shoptrail.plans.sessions.session_table import (
    SessionTable,
    session_table_daily_merge,
)
from shoptrail.plans.traffic.pages import page_flow_conversion
from shoptrail.sources.actions import read_actions
from shoptrail.sources.database import require_database
from shoptrail.sources.reports import FileReportStore, get_report_store
from shoptrail.sources.tasks import SessionTask, InvalidTaskError
from shoptrail.twins import build_reference_sql
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.measuring import rows_read
from tests.shop import action, at

DAY = "2019-11-26"
USERS = [
    {"user_id": 1, "age": 20, "sex": "female"},
    {"user_id": 2, "age": 50, "sex": "male"},
    {"user_id": 3, "age": 51, "sex": "female"},
]
ACTIONS = [
    action("s1", 1, f"{DAY} 9:59:59", search_keyword="apple pie"),
    action("s1", 1, f"{DAY} 10:00:02", search_keyword="apple", page_id=2),
    action("s2", 1, f"{DAY} 11:00:00", click_category_id=1),
    action("s2", 1, f"{DAY} 11:00:30", click_category_id=11),
    action("s2", 1, f"{DAY} 11:00:30", click_category_id=1),
    action("s3", 2, f"{DAY} 12:00:00", pay_product_ids="5"),
    action("s4", 3, f"{DAY} 13:00:00"),
    action("s4", 3, f"{DAY} 13:30:00"),
    *(action("s5", 9, f"{DAY} 14:00:0{second}") for second in (0, 5, 6, 6)),
    action("", 1, f"{DAY} 15:00:00"),
    action("s6", 1, "soon"),
]


def task(**filters) -> str:
    return json.dumps({"startDate": DAY, "endDate": DAY} | filters)


@pytest.fixture
def five_sessions(shop) -> str:
    return shop(user_visit_action=ACTIONS, user_info=USERS)


def test_parses_task_parameters():
    parsed = SessionTask.from_json(
        '{startDate: "2019-11-01", "endDate": "2019-11-30", endAge: 35, sex: "", cities: null,'
        ' keywords: "a: b, c,", categoryIds: 7, targetPageFlow: "1,2"}'
    )
    dates = ("2019-11-01", "2019-11-30")
    assert parsed == SessionTask(
        dates, keywords=("a: b", " c"), category_ids=("7",), page_flow=(1, 2)
    )


@pytest.mark.parametrize(
    "params",
    [
        *(None, "", "[]", task() + "x"),
        *(
            task(endDate="2019-11-31"),
            task(endDate="20191130"),
            task(startAge=2.5),
            task(sex=[]),
        ),
    ],
)
def test_rejects_invalid_task_parameters(params):
    with pytest.raises(InvalidTaskError):
        SessionTask.from_json(params)


def test_rollup(spark, five_sessions):
    assert_rows(
        session_rollup(spark, five_sessions).filter("user_id = 1"),
        [
            (
                "s1",
                1,
                ["apple", "apple pie"],
                [],
                datetime(2019, 11, 26, 9, 59, 59),
                3,
                2,
            ),
            ("s2", 1, [], [1, 11], datetime(2019, 11, 26, 11), 30, 3),
        ],
    )


def _nonzero_fields(report_df) -> dict:
    (row,) = report_df.drop("taskid").collect()
    return {name: value for name, value in row.asDict().items() if value != 0}


def test_ratio_report_is_stored_once_per_taskid(spark, five_sessions):
    expected = {
        "session_count": 3,
        "visit_length_1s_3s_ratio": 0.33,
        "visit_length_10s_30s_ratio": 0.33,
        "step_length_1_3_ratio": 1.0,
    }
    for taskid in ("it's first", "second", "it's first"):
        assert (
            _nonzero_fields(session_ratio_report(spark, five_sessions, taskid=taskid))
            == expected
        )
    stored_df = require_database(spark).read(REPORT_TABLE)
    for taskid in ("it's first", "second"):
        assert _nonzero_fields(stored_df.filter(stored_df.taskid == taskid)) == expected


def test_cluster_without_database_falls_back_to_file_report_store(
    spark, five_sessions, monkeypatch
):
    monkeypatch.setattr("shoptrail.sources.database.in_one_process", lambda _: False)
    store = get_report_store(spark)
    assert isinstance(store, FileReportStore)
    for taskid in ("first", "second", "first"):
        session_ratio_report(spark, five_sessions, taskid=taskid)
    assert_rows(
        store.read(REPORT_TABLE).select("taskid", "session_count"),
        [("first", 3), ("second", 3)],
    )
    step_ratios_df = (
        session_ratio_by_tag(spark, five_sessions)
        .filter("measure = 'step'")
        .drop("measure")
    )
    assert_rows(store.read(TAG_TABLES["step"]), step_ratios_df.collect())


def test_ratio_report_without_sessions_is_all_zeros(spark, empty_dir):
    assert _nonzero_fields(session_ratio_report(spark, empty_dir)) == {}


def test_single_day_rerun_overwrites_its_rows_in_both_tag_tables(spark, odd_dir):
    all_days_df = session_ratio_by_tag(spark, odd_dir)
    single_day_df = session_ratio_by_tag(spark, odd_dir, day=DAY)
    assert_rows(
        single_day_df, all_days_df.filter(all_days_df.action_date == DAY).collect()
    )
    for measure, table in TAG_TABLES.items():
        expected_df = all_days_df.filter(all_days_df.measure == measure).drop("measure")
        assert_rows(require_database(spark).read(table), expected_df.collect())


def test_invalid_tasks_are_logged_and_valid_tasks_are_batched_across_scans(
    spark, shop, caplog, monkeypatch
):
    monkeypatch.setattr(selection, "TASKS_PER_SCAN", 2)
    tasks = [
        task(keywords="apple"),
        "{",
        task(categoryIds="11", sex="female"),
        task(endAge=1),
        task(keywords="pie"),
    ]
    task_rows = [
        {"task_id": task_id, "params": params} for task_id, params in enumerate(tasks)
    ]
    data_dir = shop(user_visit_action=ACTIONS, user_info=USERS, analysis_task=task_rows)
    with caplog.at_level(logging.WARNING):
        selected_df = selection.session_filter_by_task(spark, data_dir).select(
            "task_id", "session_id"
        )
    assert_rows(
        selected_df, [(0, "s1"), (2, "s2"), (3, "s1"), (3, "s2"), (3, "s3"), (3, "s4")]
    )
    assert "Task 1 is skipped" in caplog.text


def test_page_flow_is_read_from_task_parameters(spark, five_sessions):
    assert_rows(
        page_flow_conversion(spark, five_sessions, task=task(targetPageFlow="8,1,2")),
        [(8, 1, 0, 0, None), (1, 2, 11, 1, 1 / 11)],
    )
    for flow in (None, "1", "1,x,3", "1,,3"):
        with pytest.raises(InvalidTaskError):
            page_flow_conversion(spark, five_sessions, task=task(targetPageFlow=flow))
    assert (
        session_ratio_report(spark, five_sessions, task=task(targetPageFlow="1,x,3"))
        .first()
        .session_count
        == 4
    )


def test_packed_export_writes_records(spark, five_sessions, tmp_path):
    export_df = session_packed_export(
        spark, five_sessions, output=str(tmp_path / "export")
    )
    assert_rows(
        spark.read.text(str(tmp_path / "export")), export_df.select("packed").collect()
    )
    assert export_df.count() == 4


def _quotas(hourly_counts: Counter, sample_size: int) -> Counter:
    days = sorted({day for day, _ in hourly_counts})
    quotas = Counter()
    for index, day in enumerate(days):
        day_counts = {
            hour: count for hour, count in hourly_counts.items() if hour[0] == day
        }
        total = sum(day_counts.values())
        day_quota = min(
            sample_size // len(days) + (index < sample_size % len(days)), total
        )
        shares = {
            hour: day_quota * count // total for hour, count in day_counts.items()
        }
        by_remainder = sorted(
            (-(day_quota * count % total), hour) for hour, count in day_counts.items()
        )
        quotas += Counter(shares) + Counter(
            hour for _, hour in by_remainder[: day_quota - sum(shares.values())]
        )
    return quotas


@pytest.mark.parametrize("size", [7, 100, 5000])
def test_random_extract_matches_stratified_quotas(spark, sample_dir, size):
    candidates = {
        row[:3]
        for row in collect_sorted_rows(
            run_sql(build_reference_sql("default_task_sessions"), sample_dir)
        )
    }
    counts = Counter((start.date(), start.hour) for _, _, start in candidates)
    sampled_rows = collect_sorted_rows(
        session_random_extract(spark, sample_dir, size=size)
    )

    assert sorted(row[:4] for row in sampled_rows) == sorted(
        (*hour, number + 1, counts[hour])
        for hour, quota in _quotas(counts, size).items()
        for number in range(quota)
    )
    assert len({row[4:] for row in sampled_rows} & candidates) == len(sampled_rows)
    assert all(
        (start.date(), start.hour) == (day, hour)
        for day, hour, *_, start in sampled_rows
    )


def test_random_extract_depends_on_seed_but_not_row_order(spark, shop):
    actions = [action(f"s{number}", 1, at(number * 40)) for number in range(200)]
    ordered_dir, reversed_dir = (
        shop(user_visit_action=rows, user_info=USERS)
        for rows in (actions, actions[::-1] * 2)
    )
    sampled_rows = collect_sorted_rows(
        session_random_extract(spark, ordered_dir, size=10)
    )
    assert (
        collect_sorted_rows(session_random_extract(spark, reversed_dir, size=10))
        == sampled_rows
    )
    assert (
        collect_sorted_rows(session_random_extract(spark, ordered_dir, size=10, seed=2))
        != sampled_rows
    )


def test_session_sample_includes_all_actions_of_sampled_sessions(spark, odd_dir):
    session_actions = [
        row for row in collect_sorted_rows(read_actions(spark, odd_dir)) if row[2]
    ]
    sample_df = session_sample_actions(spark, odd_dir, fraction=0.3)
    sampled_keys = {row[1:3] for row in collect_sorted_rows(sample_df)}
    assert_rows(sample_df, [row for row in session_actions if row[1:3] in sampled_keys])
    assert len(sampled_keys) / len(
        {row[1:3] for row in session_actions}
    ) == pytest.approx(0.3, abs=0.1)


def test_daily_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    actions_df = read_actions(spark, odd_dir)
    days = sorted(
        day for (day,) in actions_df.select("action_date").distinct().collect()
    )
    for batch_days in (days[20::2], days[20::2], days[5:25]):
        SessionTable(spark, str(tmp_path)).merge_days(actions_df, batch_days)
    merged_df = session_table_daily_merge(
        spark, odd_dir, output=str(tmp_path), instalments=1
    )
    assert_matches_reference_sql(merged_df, "session_table_daily_merge", odd_dir)


def test_incremental_merge_does_not_read_sessions_from_other_weeks(
    spark, shop, tmp_path
):
    history_dir = shop(
        user_visit_action=[action(f"s{number}", 1, at(0)) for number in range(2000)]
    )
    session_table_daily_merge(spark, history_dir, output=str(tmp_path))
    offset = 14 * 86_400
    updates_dir = shop(
        user_visit_action=[
            action("s7", 1, at(offset)),
            action("not asked for", 1, at(2 * offset)),
        ]
    )
    with rows_read(spark) as get_rows_read:
        sessions_df = session_table_daily_merge(
            spark, updates_dir, output=str(tmp_path), days="2019-12-10"
        )
    assert get_rows_read() < 100
    assert sessions_df.count() == 2000
    assert_rows(
        sessions_df.filter("log_days > 1"), [("s7", 1, at(0), at(offset), offset, 2, 2)]
    )
