"""String helpers for empty checks, field extraction, word splitting and ID list parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

# Matches a comma-separated element of 1-18 digits, ignoring surrounding spaces.
_ID_LIST_PATTERN = r"(?:^|,) *+(\d{1,18}) *+(?=,|\z)"


def is_empty(text: Column) -> Column:
    """Check whether the string is null or empty. Never returns null."""
    return text.isNull() | (text == "")


def non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def trim_commas(text: Column) -> Column:
    """Remove one leading and one trailing comma."""
    return regexp_replace(text, r"^,|,\z", "")


def two_digits(value: Column) -> Column:
    """Cast to a string and left-pad with zeros to two characters. Longer strings are not truncated."""
    text = value.cast("string")
    return lpad(text, greatest(length(text), lit(2)), "0")


def get_csv_field(line: Column, index: int) -> Column:
    """Return the comma-separated field at the zero-based ``index``, or null if it is out of range."""
    return get(split(line, ",", index + 2), index)


def parse_id_list(text: Column) -> Column:
    """Extract numeric IDs from a comma-separated list, preserving order and duplicates. Null input returns null."""
    return regexp_extract_all(text, lit(_ID_LIST_PATTERN)).cast("array<bigint>")


def listed_ids_or_empty(text: Column) -> Column:
    return coalesce(parse_id_list(text), array())


def split_on_spaces(line: Column) -> Column:
    """Split a line on each space. Consecutive spaces produce empty strings."""
    return split(line, " ")


def split_on_spaces_and_newlines(text: Column) -> Column:
    """Split a string on each space, line feed and carriage return."""
    space = lit(" ")
    return split_on_spaces(replace(replace(text, lit("\n"), space), lit("\r"), space))
