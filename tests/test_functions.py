from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, expr, lit, size, split, struct

from shoptrail.functions import conditions, packed, text, times
from shoptrail.functions.average import ExactAverage, register_average
from shoptrail.functions.buckets import (
    STEP_BUCKETS,
    STEP_TAGS,
    VISIT_BUCKETS,
    VISIT_TAGS,
)
from shoptrail.functions.calendar import calendar_columns
from shoptrail.functions.numbers import rounded_ratio, small_number
from shoptrail.functions.sql_functions import register_time_functions
from tests.odd_rows import INVALID_TIMES, UNUSUAL_TIMES


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def check_cases(
        function, cases: dict, dtype: str = "string", column: str = "value"
    ) -> None:
        input_df = spark.range(1).select(
            explode(lit(list(cases)).cast(f"array<{dtype}>")).alias(column)
        )
        assert dict(input_df.select(column, function(col(column))).collect()) == cases

    return check_cases


def test_parses_only_valid_timestamps(check):
    epoch_seconds = {
        time_str: (
            datetime.strptime(time_str, "%Y-%m-%d %H:%M:%S") - datetime(1970, 1, 1)
        )
        // timedelta(seconds=1)
        for time_str in UNUSUAL_TIMES
    }
    check(times.parse_time, epoch_seconds | dict.fromkeys(INVALID_TIMES))
    check(
        times.is_valid_time,
        dict.fromkeys(UNUSUAL_TIMES, True) | dict.fromkeys(INVALID_TIMES, False),
    )


@pytest.mark.parametrize(
    ("function", "recent", "before_1970"),
    [
        (times.format_time, "2020-03-08 02:05:07", "0987-12-31 23:59:59"),
        (times.format_date, "2020-03-08", "0987-12-31"),
        (times.date_key, "20200308", "09871231"),
        (times.date_hour_key, "2020-03-08_02", "0987-12-31_23"),
        (times.minute_key, "202003080205", "098712312359"),
        (times.hour_of, 2, 23),
    ],
)
def test_time_keys(check, function, recent, before_1970):
    cases = {
        "2020-03-08 2:05:07": recent,
        "0987-12-31 23:59:59": before_1970,
        None: None,
    }
    check(lambda time_str: function(times.parse_time(time_str)), cases)


def test_date_functions(check):
    check(
        times.parse_date_key,
        {
            "20200229": date(2020, 2, 29),
            "20190229": None,
            "2020011": None,
            "2020-1-1": None,
        },
    )
    check(
        times.parse_unpadded_date,
        {
            "2003-1-1": date(2003, 1, 1),
            "2003-01-01": date(2003, 1, 1),
            " 2003-1-1": None,
        },
    )
    assert times.day_before(date(2020, 3, 1)) == date(2020, 2, 29)
    assert times.day_before() < times.today()


def test_calendar_attributes(check):
    cases = {
        "2003-01-01": ("2003-1-1", 200301, 2003, 1, 1, 3, 1, 1, 1, 1),
        "2003-01-20": ("2003-1-20", 200301, 2003, 1, 20, 1, 4, 1, 2, 2),
        "2019-12-31": ("2019-12-31", 201912, 2019, 12, 31, 2, 1, 4, 3, 2),
    }
    check(lambda day: struct(*calendar_columns(day.cast("date"))), cases)


def test_text_functions(check):
    check(text.is_empty, {None: True, "": True, " ": False})
    check(
        text.trim_commas,
        {",a,b,": "a,b", "a": "a", "": "", ",": "", ",,a,,": ",a,", "a,\n": "a,\n"},
    )
    check(text.two_digits, {"5": "05", "12": "12", "123": "123", None: None})
    check(lambda line: text.get_csv_field(line, 1), {"a,b,c": "b", "a,": "", "a": None})
    check(
        text.listed_ids_or_empty,
        {" 1 ,,02,x,-3,1": [1, 2, 1], "4\n": [], "9" * 19: [], None: []},
    )
    check(small_number, {"020": 20, "-1": None, "1\n": None, "1234567890": None})


def test_ratios_round_half_up(check):
    check(
        lambda _: rounded_ratio("value", "1000"),
        {285: 0.29, 125: 0.13, 5: 0.01, 4: 0.0, 1005: 1.01},
        "bigint",
    )
    check(lambda _: rounded_ratio("0", "value"), {0: 0.0}, "bigint")


@pytest.mark.parametrize(
    ("buckets", "cases"),
    [
        (
            VISIT_BUCKETS,
            {
                0: "0s",
                3: "1s_3s",
                30: "10s_30s",
                31: "30s_60s",
                1800: "10m_30m",
                1801: "30m",
            },
        ),
        (
            VISIT_TAGS,
            {0: "0s", 29: "10s~30s", 30: "30s~60s", 1799: "10m~30m", 1800: "30m以上"},
        ),
        (STEP_BUCKETS, {0: None, 1: "1_3", 60: "30_60", 61: "60"}),
        (STEP_TAGS, {59: "30~60", 60: "60以上"}),
    ],
)
def test_bucket_boundaries(check, buckets, cases):
    check(lambda _: buckets.label(), cases, "bigint", f"{buckets.measure}_length")


def test_packed_fields(check):
    check(
        lambda record: packed.get_field(record, "a.b"),
        {"x=1|a.b=3|": "3", "a.b=|a.b=1=2|a.b=4": "4", "axb=1": None},
    )
    updates = {"b=2|a=1": "a=1|b=9", "a=1|a=2=3|junk|": "a=2=3", "": "", None: None}
    check(lambda record: packed.set_field(record, "b", "9"), updates)
    check(
        lambda record: packed.set_field(packed.set_field(record, "b", "9"), "b", "9"),
        updates,
    )
    check(
        lambda value: packed.pack_fields({"z": value, "a": lit(1)}),
        {"x": "z=x|a=1|", None: "z=|a=1|"},
    )


def test_long_records_and_lists_are_not_truncated(spark):
    record = expr(
        "array_join(transform(sequence(1, 50000), n -> concat('f', n % 40000, '=', n)), '|')"
    )
    id_list = expr("array_join(cast(sequence(1, 200000) AS array<string>), ' ,')")
    updated = packed.set_field(record, "f1", "x")
    result_df = spark.range(1).select(
        size(split(updated, r"\|")), size(text.parse_id_list(id_list))
    )
    assert tuple(result_df.first()) == (40_000, 200_000)


def test_conditions_match_all_when_unset_and_reject_null_when_set(check):
    check(
        lambda value: conditions.within(value, (20, 50)),
        {19: False, 20: True, 50: True, None: False},
        "int",
    )
    check(
        lambda value: conditions.equal_to(value, "a"),
        {"a": True, "A": False, None: False},
    )
    check(lambda value: conditions.one_of(value, ()), {"a": False, None: False})
    check(
        lambda value: conditions.lists_one_of(value, ["1", "2"]),
        {"3,2": True, "12": False, None: False},
    )
    for condition in (
        conditions.within,
        conditions.equal_to,
        conditions.one_of,
        conditions.lists_one_of,
    ):
        check(
            lambda value, condition=condition: condition(value, None),
            {"a": True, None: True},
        )


def test_time_functions_are_callable_from_sql(spark):
    register_time_functions(spark)
    result_df = spark.sql(
        """SELECT hour_of('2020-03-17 9:05:07'), hour_of('9:05'),
                  seconds_between('2020-03-08 1:59:59', '2020-03-08 10:00:02'), seconds_between('', NULL)"""
    )
    assert tuple(result_df.first()) == (9, None, 8 * 3600 + 3, None)


def test_averages_are_exact(spark):
    large_value = 10**18 - 1
    values_df = spark.sql(
        f"VALUES ({large_value}), (1), (NULL), (-{large_value}) AS numbers(value)"
    )
    assert values_df.agg(ExactAverage("value").mean()).first()[0] == float(
        Fraction(1, 3)
    )
    assert values_df.limit(0).agg(ExactAverage("value").mean()).first()[0] is None


def test_average_is_callable_from_sql_and_uses_partial_aggregation(spark, capsys):
    register_average(spark)
    people_sql = "VALUES (1, 10), (1, 20), (1, NULL), (2, NULL) AS people(team, age)"
    teams_df = spark.sql(
        f"SELECT team, average_age(age), count(*) FROM {people_sql} GROUP BY team"
    )
    assert sorted(map(tuple, teams_df.collect())) == [(1, 15.0, 3), (2, None, 1)]
    teams_df.explain()
    assert "partial_" in capsys.readouterr().out
