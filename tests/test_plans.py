"""Test that batch query plans scale to large tables: pruned scans, few shuffles, and no Cartesian products."""

import io
import json
import os
import re
from contextlib import redirect_stdout
from itertools import permutations

import pytest

from shoptrail.jobs import get_all_jobs
from tests.comparing import assert_matches_reference_sql, assert_rows
from tests.measuring import stages_run
from tests.shop import action, at, write_input_tables

JOBS = get_all_jobs()
LOG_ROWS = 3000

JOBS_WITH_JOINS = [
    "action_quality_report",
    "area_top_products",
    "city_category_grid",
    "linked_accounts",
    "people_sex_join",
    "sales_yearly_best_item",
    "sales_yearly_totals",
    "session_filter_by_task",
    "session_user_profiles",
    "task_page_flow",
    "top_category_sessions",
]


def _explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _executed_plan_tree(df) -> str:
    """Execute the query and return its final physical plan tree."""
    df.collect()
    return re.split("== Initial Plan ==|\n\n", _explain_plan(df))[0]


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_joins_work_with_broadcast_disabled(spark, odd_dir, no_broadcast, name):
    result_df = JOBS[name](spark, odd_dir)
    assert not re.search("Broadcast|CartesianProduct", _explain_plan(result_df))
    assert_matches_reference_sql(result_df, name, odd_dir)


def test_task_filters_are_pushed_down_and_columns_are_pruned(spark, odd_dir):
    plan = _explain_plan(JOBS["session_date_hour_counts"](spark, odd_dir))
    assert (
        "GreaterThanOrEqual(action_date,2019-11-01)" in plan
        and "LessThanOrEqual(age,50)" in plan
    )
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "action_date:string,user_id:bigint,session_id:string,action_time:string",
        "user_id:bigint,age:int",
    }


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("order_list_entries", 0),
        ("session_rollup", 1),
        ("session_filter_by_task", 1),
        ("top_categories", 1),
        ("session_behaviour_funnel", 3),
        ("page_transition_matrix", 4),
    ],
)
def test_action_log_is_scanned_once(spark, odd_dir, name, shuffles):
    result_df = JOBS[name](spark, odd_dir)
    plan = _executed_plan_tree(result_df)
    assert plan.count("Scan parquet") == len(result_df.inputFiles())
    assert len(re.findall(r"\bExchange \(\d", plan)) == shuffles


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        _explain_plan(JOBS["area_top_products"](spark, odd_dir)),
    )


def test_json_lines_are_parsed_once(spark, odd_dir):
    assert (
        _explain_plan(JOBS["people_age_selections"](spark, odd_dir)).count("from_json")
        == 1
    )


def _task(**filters) -> str:
    return json.dumps(
        {"startDate": "2019-11-26", "endDate": "2019-11-26", "targetPageFlow": "1,2"}
        | filters
    )


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write an action log far larger than any derived result, and more analysis tasks than one scan handles."""
    action_fields = {"search_keyword": "lamp", "click_category_id": 1}
    return write_input_tables(
        tmp_path_factory.mktemp("busy"),
        user_visit_action=[
            action(f"s{n % 5}", n % 5, at(n), **action_fields) for n in range(LOG_ROWS)
        ],
        user_info=[{"user_id": n, "age": 20 + n} for n in range(5)],
        analysis_task=[
            {"task_id": n, "params": _task(startAge=n, endAge=40)} for n in range(40)
        ],
        city_area=[{"city_id": 1}],
    )


@pytest.mark.parametrize(
    ("name", "options", "passes", "large_shuffles"),
    [
        ("session_ratio_all_tasks", {}, 1, 0),
        ("session_date_hour_counts", {}, 1, 0),
        ("session_user_profiles", {}, 1, 0),
        ("city_category_grid", {}, 1, 0),
        ("page_flow_conversion", {}, 1, 1),
        ("task_top_categories", {}, 2, 1),
        ("task_page_flow", {}, 2, 2),
        ("task_page_flow", {"task": _task(keywords="lamp")}, 2, 2),
    ],
)
def test_scan_and_shuffle_counts_without_broadcast(
    spark, busy_dir, no_broadcast, name, options, passes, large_shuffles
):
    with stages_run(spark) as stages:
        assert JOBS[name](spark, busy_dir, **options).collect()
    assert sum(stage.inputRecords() for stage in stages) // LOG_ROWS == passes
    assert (
        sum(stage.shuffleWriteRecords() // LOG_ROWS for stage in stages)
        == large_shuffles
    )


@pytest.fixture(scope="module")
def many_sessions_dir(tmp_path_factory) -> str:
    """Write a duplicate-free log of multi-hour sessions that alternate between two pages and two products."""
    action_fields = [
        {"page_id": number, "click_product_id": number, "search_keyword": "lamp"}
        for number in (1, 2)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("many-sessions"),
        user_visit_action=[
            action(f"s{n % 375}", n % 5, at(9 * n), **action_fields[n % 2])
            for n in range(LOG_ROWS)
        ],
        user_info=[{"user_id": n, "age": 19 + n} for n in range(5)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "page_flow_conversion",
        "page_transition_matrix",
        "task_page_flow",
        "action_quality_report",
    ],
)
def test_large_log_is_split_into_small_tasks(
    spark, many_sessions_dir, no_broadcast, monkeypatch, name
):
    assert_matches_reference_sql(
        _run_in_small_tasks(spark, many_sessions_dir, monkeypatch, name),
        name,
        many_sessions_dir,
    )


def _run_in_small_tasks(spark, data_dir: str, monkeypatch, job_name: str):
    """Run a job with tasks sized to 1/20 of the log, assert shuffle reads per task are small, and return the result."""
    log_bytes = os.path.getsize(f"{data_dir}/user_visit_action.parquet")
    monkeypatch.setattr(
        "shoptrail.operators.partitions.FILE_BYTES_PER_TASK", log_bytes // 20
    )
    with stages_run(spark) as stages:
        result_df = JOBS[job_name](spark, data_dir)
        assert result_df.collect()
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        < LOG_ROWS / 10
    )
    return result_df


def test_browse_rank_builds_edges_from_large_log_in_small_tasks(
    spark, many_sessions_dir, monkeypatch
):
    ranked_df = _run_in_small_tasks(
        spark, many_sessions_dir, monkeypatch, "product_browse_rank"
    )
    assert_rows(ranked_df, [(1, LOG_ROWS // 2, 0.5), (2, LOG_ROWS // 2, 0.5)])


def test_browse_rank_processes_dense_graph_in_small_tasks(
    spark, shop, no_broadcast, no_adaptive, monkeypatch
):
    products = range(45)
    clicks = [
        action(f"s{number}", number, at(second), click_product_id=product)
        for number, edge in enumerate(permutations(products, 2))
        for second, product in enumerate(edge)
    ]
    monkeypatch.setattr("shoptrail.operators.random_walk.LINKS_PER_TASK", 200)
    ranked_df = _run_in_small_tasks(
        spark, shop(user_visit_action=clicks), monkeypatch, "product_browse_rank"
    )
    assert_rows(
        ranked_df,
        [
            (product, len(clicks) // len(products), 1 / len(products))
            for product in products
        ],
    )
