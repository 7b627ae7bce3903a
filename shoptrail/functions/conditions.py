"""Optional filter predicates. An unset (``None``) filter matches every row; otherwise null values never match.

The predicates never evaluate to null and are simple enough for predicate pushdown.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, lit, split


def within(value: Column, bounds: tuple | None) -> Column:
    """Check whether the value is between the two bounds, inclusive."""
    return lit(True) if bounds is None else value.isNotNull() & value.between(*bounds)


def equal_to(value: Column, wanted: str | None) -> Column:
    return lit(True) if wanted is None else value.eqNullSafe(wanted)


def one_of(value: Column, wanted: Sequence[str] | None) -> Column:
    return lit(True) if wanted is None else value.isNotNull() & value.isin(list(wanted))


def lists_one_of(listed: Column, wanted: Sequence[str] | None) -> Column:
    """Check whether any element of a comma-separated string exactly matches a value in ``wanted``."""
    if wanted is None:
        return lit(True)
    return listed.isNotNull() & arrays_overlap(split(listed, ","), lit(list(wanted)))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
