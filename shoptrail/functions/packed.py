"""Helpers for records serialized as ``name=value|name=value`` strings."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lit,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from shoptrail.functions.arrays import last_entry_per_key
from shoptrail.functions.text import empty_to_null


def get_field(record: Column, name: str) -> Column:
    """Return the first non-empty value for ``name`` that contains no '=', or null if there is none."""
    return empty_to_null(
        regexp_extract(record, rf"(?:^|\|){re.escape(name)}=([^|=]++)(?:\||\z)", 1)
    )


def set_field(record: Column, name: str, value: str) -> Column:
    """Overwrite a field if it exists in the record.

    The result is normalized: entries without '=' are dropped, duplicate names keep their last value, and
    fields are sorted by name.
    """
    pairs = F.filter(split(record, r"\|"), lambda part: part.contains("="))
    entries = transform(
        pairs,
        lambda pair: struct(
            substring_index(pair, "=", 1).alias("key"), pair.alias("value")
        ),
    )
    updated = transform(
        last_entry_per_key(entries),
        lambda field: when(field.key == name, f"{name}={value}").otherwise(field.value),
    )
    return array_join(updated, "|")


def pack_fields(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields in order, each terminated by a pipe. Nulls are written as empty values."""
    parts = []
    for name, value in fields.items():
        parts += [lit(f"{name}="), value.cast("string"), lit("|")]
    return concat_ws("", *parts)
