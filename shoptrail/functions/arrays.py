"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, sort_array, struct, transform


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if multiple lambdas reference it."""
    return transform(array(value), func)[0]


def last_entry_per_key(entries: Column) -> Column:
    """Deduplicate an array of ``(key, value)`` structs, returning the last entry per key, sorted by key."""
    indexed_entries = transform(
        entries,
        lambda entry, i: struct(
            entry.key.alias("key"), i.alias("at"), entry.value.alias("value")
        ),
    )
    return _evaluate_once(
        sort_array(indexed_entries),
        lambda ordered: F.filter(
            ordered, lambda entry, i: ~entry.key.eqNullSafe(get(ordered, i + 1).key)
        ),
    )
