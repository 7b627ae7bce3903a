"""Strict parsing of JSON lines with Spark's built-in parser.

By default, ``from_json`` ignores trailing content after the first value, and parses ``12`` and ``"12"``
identically for string fields. Two preprocessing steps address these limitations:

* Every string literal is prefixed with a marker, so quoted and unquoted values can be distinguished.
* The line is wrapped in an array and followed by an unmarked sentinel object. The array has exactly
  these two elements only if the line is a single JSON value.

A field's text after marking is called a *token*; the ``token_*`` functions cast it or infer its type.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shoptrail.functions.arrays import last_entry_per_key

_MARKER = "~"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    # Raise the length limits so a very long number or string doesn't mark the whole record as corrupt.
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def token_text(token: Column) -> Column:
    """Return the token without its marker if it was a JSON string, otherwise null."""
    return when(token.startswith(_MARKER), substr(token, lit(len(_MARKER) + 1)))


def token_integer(token: Column) -> Column:
    """Return the token as a bigint if it was an unquoted integer of at most 18 digits, otherwise null."""
    return when(token.rlike(r"^-?\d{1,18}\z"), token.try_cast("bigint"))


def token_type(token: Column) -> Column:
    """Infer the narrowest type of a non-null token: string, struct, array, boolean, bigint or double."""
    return (
        when(token.startswith(_MARKER), "string")
        .when(token.startswith("{"), "struct")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.try_cast("bigint").isNotNull(), "bigint")
        .when(token.isNotNull(), "double")
    )


_TOKEN_READERS = {"string": token_text, "bigint": token_integer}


def _parse_record(lines: DataFrame, column: str, record_type: DataType) -> DataFrame:
    """Replace a column of JSON lines with ``record``, which is null unless the line is exactly one JSON object."""
    marked = regexp_replace(column, _STRING_LITERAL, f'"{_MARKER}$1')
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":true}]}'))
    schema = (
        StructType().add("items", ArrayType(record_type)).add("broken", StringType())
    )
    # The generator blocks predicate pushdown, which would otherwise parse each line again.
    parsed = lines.select("*", inline(array(from_json(wrapped, schema, _OPTIONS))))
    is_valid = expr(
        "broken IS NULL AND size(items) = 2 AND get(items, 1)['end'] IS NOT NULL"
    )
    return parsed.withColumn("record", when(is_valid, get("items", 0))).drop(
        column, "items", "broken"
    )


def parse_json_fields(
    lines: DataFrame, column: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Replace a column of JSON lines with ``is_record`` and the declared top-level fields.

    ``field_types`` maps field names to "string" or "bigint". A field with a mismatched type becomes null
    without affecting the others. For duplicate keys, the last value is used.
    """
    field_names = [_MARKER + name for name in field_types] + ["end"]
    parsed = _parse_record(
        lines,
        column,
        StructType([StructField(name, StringType()) for name in field_names]),
    )
    record = col("record")
    typed_columns = [
        _TOKEN_READERS[dtype](record[_MARKER + name]).alias(name)
        for name, dtype in field_types.items()
    ]
    return parsed.select(
        "*", record.isNotNull().alias("is_record"), *typed_columns
    ).drop("record")


def explode_json_fields(lines: DataFrame, column: str) -> DataFrame:
    """Explode each record into one row per top-level field, with ``field_name`` and ``token`` columns."""
    records = _parse_record(lines, column, MapType(StringType(), StringType()))
    exploded = records.withColumn(
        "member", explode(last_entry_per_key(map_entries("record")))
    )
    field_columns = {
        "field_name": token_text(col("member.key")),
        "token": col("member.value"),
    }
    return exploded.withColumns(field_columns).drop("record", "member")
