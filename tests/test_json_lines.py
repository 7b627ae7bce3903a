"""Compare the JSON Lines parser with Python's ``json`` module on generated, deliberately corrupted lines."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shoptrail.sources.json_lines import (
    explode_json_fields,
    parse_json_fields,
    token_type,
)
from tests.comparing import assert_rows
from tests.shop import to_arrow_table, file_lines

_TYPE_NAMES = {
    str: "string",
    dict: "struct",
    list: "array",
    bool: "boolean",
    int: "bigint",
    float: "double",
}

_names = st.sampled_from(
    ['"name"', '"age"', '"\\u0061ge"', '"Age"', '"end"', '"~age"', '""']
)
_numbers = st.sampled_from(
    ["1", "-0", "13", "1.0", "1e2", "1e999", "9" * 18, "9" * 19, "NaN"]
)
_scalars = _numbers | st.sampled_from(
    ["true", "null", '"13"', '"\\""', '"é\\\\"', '""']
)


def _objects(values):
    members = st.lists(st.tuples(_names, values).map(": ".join), max_size=4)
    return members.map(lambda pairs: "{" + ", ".join(pairs) + "}")


_values = st.recursive(
    _scalars, lambda inner: _objects(inner) | inner.map("[{}]".format), max_leaves=4
)


@st.composite
def _lines(draw):
    line = draw(_objects(_values))
    offset = draw(st.integers(0, len(line)))
    noise = draw(
        st.sampled_from(
            [
                "",
                "",
                "",
                " ",
                "\t",
                '"',
                "\\",
                ",",
                "}",
                "]",
                "x",
                ',{"end":true}]}',
                "//",
            ]
        )
    )
    return (
        line[:offset]
        + noise
        + line[offset + draw(st.sampled_from([0, 0, 0, 1, 999])) :]
    )


def _refuse(constant):
    raise ValueError(constant)


def _parse_record(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=_refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _type_name(value) -> str | None:
    return (
        "double"
        if type(value) is int and abs(value) >= 2**63
        else _TYPE_NAMES.get(type(value))
    )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_lines(), min_size=100, max_size=100))
def test_matches_stdlib_json_parser(spark, lines):
    lines_df = spark.createDataFrame(to_arrow_table("tb_stock", file_lines(lines)))
    records = [_parse_record(line) for line in lines]

    expected = []
    for line_id, record in enumerate(records):
        name, age = (record or {}).get("name"), (record or {}).get("age")
        age = age if type(age) is int and abs(age) < 10**18 else None
        expected.append(
            (line_id, record is not None, name if isinstance(name, str) else None, age)
        )
    assert_rows(
        parse_json_fields(lines_df, "raw_line", {"name": "string", "age": "bigint"}),
        expected,
    )

    fields_df = explode_json_fields(lines_df, "raw_line").select(
        "line_id", "field_name", token_type(col("token"))
    )
    assert_rows(
        fields_df,
        [
            (line_id, name, _type_name(record[name]))
            for line_id, record in enumerate(records)
            for name in record or {}
        ],
    )


def test_parses_records_with_very_long_values(spark):
    values = ['"' + '\\"' * 500_000 + '"', "1" * 5000, "[" * 500 + "]" * 500]
    lines = [f'{{"other": {value}, "age": 3}}' for value in values]
    lines_df = spark.createDataFrame(
        to_arrow_table("tb_stock", file_lines([*lines, lines[0][:-20]]))
    )
    parsed_df = parse_json_fields(lines_df, "raw_line", {"age": "bigint"})
    assert_rows(parsed_df, [(0, True, 3), (1, True, 3), (2, True, 3), (3, False, None)])
    long_fields_df = explode_json_fields(lines_df, "raw_line").filter(
        "field_name = 'other'"
    )
    assert_rows(
        long_fields_df.select("line_id", token_type(col("token"))),
        enumerate(["string", "double", "array"]),
    )
