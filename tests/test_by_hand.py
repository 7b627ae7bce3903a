"""Check report rows and schemas against hand-computed results, covering ties, boundary values and duplicate keys."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from shoptrail.functions import times
from shoptrail.jobs import get_all_jobs
from tests.comparing import assert_rows
from tests.shop import NOON, action, ad_click, at, file_lines, write_input_tables

DAY, NEXT_DAY = "2019-11-26", "2019-11-27"
LAMP_TASK = json.dumps(
    {"startDate": DAY, "endDate": DAY, "keywords": "lamp", "targetPageFlow": "1,2,3"}
)


def click(category_id: int, product_id: int) -> dict:
    return {"click_category_id": category_id, "click_product_id": product_id}


TABLES = {
    "user_info": [
        {"user_id": 1, "age": 20, "sex": "female", "city": "X"},
        {"user_id": 2, "age": 20, "sex": "male", "city": ""},
        {"user_id": 3, "age": 30, "sex": "male", "city": "unknown"},
    ],
    "product_info": [
        {
            "product_id": 10,
            "product_name": "lamp",
            "extend_info": '{"product_status": 0}',
        },
        {
            "product_id": 11,
            "product_name": "pot",
            "extend_info": '{"product_status": 1}',
        },
        {
            "product_id": 12,
            "product_name": "cup",
            "extend_info": '{"product_status": "1"}',
        },
    ],
    "city_area": [{"city_id": 1, "city_name": "X", "province": "P", "area": "north"}],
    "analysis_task": [{"task_id": 1, "params": LAMP_TASK}],
    "user_visit_action": [
        action("a", 1, at(-1), search_keyword="lamp"),
        *[action("a", 1, at(9), page_id=2, **click(5, 10))] * 2,
        action(
            "a",
            1,
            at(29),
            page_id=3,
            order_category_ids="6, 6,x",
            order_product_ids="11,11",
        ),
        action("b", 2, at(0), **click(5, 13)),
        action(
            "b", 2, at(31), pay_category_ids="7", pay_product_ids="11", **click(6, 12)
        ),
        action("c", 9, at(60), **click(7, 11)),
        action("d", 1, at(-86_400), action_date=NEXT_DAY, city_id=-1, **click(4, 14)),
        action("", 2, "never"),
    ],
    "ad_click_log": [
        *[ad_click(1, 1, 70, NOON, arrived_at=at(0.9))] * 20,
        ad_click(2, 1, 70, at(5), arrived_at=at(3)),
        *[ad_click(3, 2, 70, at(-0.1), arrived_at=at(3600))] * 20,
        ad_click(4, 9, 71, NOON),
        ad_click(5, 3, 70, NOON, click_ms=0),
    ],
    "tb_stock": file_lines(
        [
            "A,N,2019-12-30",
            "B,,2019-12-30",
            "B,,2019-12-30",
            "C,N,2020-1-1",
            "D,N,2019-12-31",
        ]
    ),
    "tb_stock_detail": file_lines(
        [
            "A,1,07,4,5,20",
            "A,0,x,1,0,0",
            "B,0,7,2,5,10",
            "C,0,7,-1,2.5,-2.50",
            "D,0,7,1,1,9",
            "E,0,7,1,1,1",
            "A,0,7",
        ]
    ),
    "tb_date": file_lines(
        ["2019-12-30,201912,2019,12,30,1,1,4,3,2", "2020-1-1,202001,2020,1,1,3,1,1,1,1"]
    ),
}

REFUND = Decimal("-2.5")
CATEGORIES_SCHEMA = "place int, category_id bigint, click_count bigint, order_count bigint, pay_count bigint"
OPTIONS = {
    "task_top_categories": {"task": LAMP_TASK},
    "task_page_flow": {"task": LAMP_TASK},
}
EXPECTED = {
    "top_categories": (
        CATEGORIES_SCHEMA,
        [(1, 5, 3, 0, 0), (2, 6, 1, 2, 0), (3, 7, 1, 0, 1), (4, 4, 1, 0, 0)],
    ),
    "task_top_categories": (CATEGORIES_SCHEMA, [(1, 5, 2, 0, 0), (2, 6, 0, 2, 0)]),
    "task_page_flow": (
        "from_page bigint, to_page bigint, from_views bigint, jump_count bigint, conversion_rate double",
        [(1, 2, 1, 1, 1.0), (2, 3, 2, 1, 0.5)],
    ),
    "top_category_sessions": (
        "category_id bigint, place int, session_id string, user_id bigint, click_count bigint",
        [
            (5, 1, "a", 1, 2),
            (5, 2, "b", 2, 1),
            (6, 1, "b", 2, 1),
            (7, 1, "c", 9, 1),
            (4, 1, "d", 1, 1),
        ],
    ),
    "area_top_products": (
        "area string, place int, product_id bigint, click_count bigint, product_name string, product_status string",
        [
            ("north", 1, 10, 2, "lamp", "self"),
            ("north", 2, 11, 1, "pot", "third party"),
            ("north", 3, 12, 1, "cup", None),
        ],
    ),
    "seller_type_conversion": (
        """seller_type string, product_count bigint, click_count bigint, order_count bigint, pay_count bigint,
           pay_rate double""",
        [
            ("self", 1, 2, 0, 0, None),
            ("third party", 1, 1, 2, 1, 0.5),
            ("unknown", 3, 3, 0, 0, None),
        ],
    ),
    "session_hour_share": (
        "action_date string, start_hour int, session_count bigint, hour_ratio double",
        [(DAY, 11, 1, 0.33), (DAY, 12, 2, 0.67), (NEXT_DAY, 12, 1, 1.0)],
    ),
    "user_behaviour_profile": (
        """user_id bigint, session_count bigint, active_days bigint, search_count bigint, click_count bigint,
           order_count bigint, pay_count bigint, top_category_id bigint, last_time timestamp""",
        [
            (1, 2, 2, 1, 3, 1, 0, 5, at(29)),
            (2, 1, 1, 0, 2, 0, 1, 5, at(31)),
            (3, 0, 0, 0, 0, 0, 0, None, None),
        ],
    ),
    "user_retention_cohorts": (
        "cohort_date date, day_offset int, cohort_size bigint, active_users bigint, retention_rate double",
        [
            (date(2019, 11, 25), 0, 1, 1, 1.0),
            (date(2019, 11, 25), 1, 1, 1, 1.0),
            (date(2019, 11, 26), 0, 2, 2, 1.0),
        ],
    ),
    "action_quality_report": (
        """action_date string, row_count bigint, repeated_rows bigint, no_session bigint, bad_time bigint,
           late_rows bigint, unknown_user bigint, unknown_product bigint, unknown_city bigint""",
        [(DAY, 8, 1, 1, 1, 0, 1, 1, 0), (NEXT_DAY, 1, 0, 0, 0, 1, 0, 1, 1)],
    ),
    "ad_click_delays": (
        """arrival_hour timestamp, timing string, click_count bigint, min_delay bigint, max_delay bigint,
           total_delay bigint""",
        [
            (NOON, "same", 21, 0, 0, 0),
            (NOON, "after", 1, -2, -2, -2),
            (at(3600), "before", 20, 3601, 3601, 72_020),
        ],
    ),
    "ad_click_offences": (
        "user_id bigint, adid bigint, click_date date, click_count bigint, first_click timestamp, last_click timestamp",
        [(1, 70, NOON.date(), 21, NOON, at(5))],
    ),
    "ad_audience_profile": (
        "adid bigint, trait string, trait_value string, user_count bigint, audience_share double, lift double",
        [
            (70, "age", "20", 2, 1.0, 1.5),
            (70, "professional", "unknown", 2, 1.0, 1.0),
            (70, "sex", "female", 1, 0.5, 1.5),
            (70, "sex", "male", 1, 0.5, 0.75),
            (70, "city", "X", 1, 0.5, 1.5),
            (70, "city", "unknown", 1, 0.5, 0.75),
        ],
    ),
    "sales_yearly_largest_order": (
        "theyear int, ordernumber string, order_amount decimal(28,2)",
        [(2019, "A", 20), (2019, "B", 20), (2020, "C", REFUND)],
    ),
    "sales_yearly_best_item": (
        "theyear int, itemid string, total_qty bigint",
        [(2019, "07", 4), (2019, "7", 4), (2020, "7", -1)],
    ),
    "sales_location_rollup": (
        """locationid string, theyear int, quarter int, order_count bigint, total_amount decimal(28,2),
           returned_amount decimal(28,2)""",
        [
            *(
                ("", *period, 1, 20, 0)
                for period in [(2019, 4), (2019, None), (None, None)]
            ),
            *(("N", 2019, quarter, 1, 20, 0) for quarter in (4, None)),
            *(("N", 2020, quarter, 1, REFUND, REFUND) for quarter in (1, None)),
            ("N", None, None, 2, 20 + REFUND, REFUND),
            (None, None, None, 3, 40 + REFUND, REFUND),
        ],
    ),
    "sales_order_baskets": (
        "ordernumber string, is_return boolean, itemids array<string>, total_qty bigint, total_amount decimal(28,2)",
        [
            ("A", False, ["x", "07"], 5, 20),
            ("B", False, ["7"], 2, 10),
            ("C", True, ["7"], -1, REFUND),
            ("D", False, ["7"], 1, 9),
            ("E", False, ["7"], 1, 1),
        ],
    ),
    "sales_control_totals": (
        """line_count bigint, total_qty bigint, stated_amount decimal(38,2), recomputed_amount decimal(38,2),
           mismatch_lines bigint, return_lines bigint, free_lines bigint""",
        [(6, 8, 40 + REFUND, 32 + REFUND, 1, 1, 1)],
    ),
    "sales_join_audit": (
        """ordernumber string, issue string, header_count bigint, line_count bigint, calendar_matches bigint,
           line_amount decimal(28,2)""",
        [
            ("B", "many_headers", 2, 1, 2, 10),
            ("D", "no_calendar_day", 1, 1, 0, 9),
            ("E", "no_header", 0, 1, 0, 1),
        ],
    ),
    "sales_calendar_fill": (
        """dateid string, years int, theyear int, month int, day int, weekday int, week int, quarter int, period int,
           halfmonth int""",
        [("2019-12-31", 201912, 2019, 12, 31, 2, 1, 4, 3, 2)],
    ),
    "sales_fact_load": (
        """theyear int, quarter int, month int, dateid string, locationid string, ordernumber string, rownum int,
           itemid string, qty int, price decimal(14,2), amount decimal(14,2)""",
        [
            (2019, 4, 12, "2019-12-30", "N", "A", 0, "x", 1, 0, 0),
            (2019, 4, 12, "2019-12-30", "N", "A", 1, "07", 4, 5, 20),
            *[(2019, 4, 12, "2019-12-30", "", "B", 0, "7", 2, 5, 10)] * 2,
            (2020, 1, 1, "2020-1-1", "N", "C", 0, "7", -1, -REFUND, REFUND),
        ],
    ),
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("small"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows_and_schema(spark, small_dir, name):
    expected_schema, expected_rows = EXPECTED[name]
    result_df = get_all_jobs()[name](spark, small_dir, **OPTIONS.get(name, {}))
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_schema).simpleString()
    )
    assert_rows(result_df, expected_rows)


def test_session_ratio_reports_all_buckets_with_inclusive_upper_bounds(
    spark, small_dir
):
    report_df = get_all_jobs()["session_ratio_all_tasks"](spark, small_dir)
    assert_rows(
        report_df.filter("ratio > 0"),
        [(1, "visit", "10s_30s", 1, 1.0), (1, "step", "4_6", 1, 1.0)],
    )
    assert report_df.count() == 16


def test_action_day_reload_defaults_to_yesterday(spark, small_dir, monkeypatch):
    monkeypatch.setattr(times, "today", lambda: datetime.fromisoformat(NEXT_DAY).date())
    assert_rows(
        get_all_jobs()["action_day_reload"](spark, small_dir),
        [(DAY, 7, 3, True), (NEXT_DAY, 1, 1, False)],
    )


def test_page_paths_count_each_session_once_and_order_ties_by_page(spark, shop):
    sessions = {"a": [2, 1, 2, 1, 2], "b": [1, 2, 2], "c": [2, 2]}
    actions = [
        action(name, 1, at(n), page_id=page)
        for name, pages in sessions.items()
        for n, page in enumerate(pages)
    ]
    actions += [action("c", 2, NOON, page_id=page) for page in (2, 1, 2)]
    paths_df = get_all_jobs()["frequent_page_paths"](
        spark, shop(user_visit_action=actions)
    )
    assert paths_df.dtypes == [
        ("page_flow", "string"),
        ("page_count", "int"),
        ("session_count", "bigint"),
    ]
    assert_rows(paths_df, [("1,2", 2, 3), ("2,2", 2, 3), ("1,2,2", 3, 2)])
