"""Column expressions that find and replace text spans. Positions are 0-based code point offsets; ends are exclusive."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 256


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of non-negative integers in a logarithmic number of passes."""

    def scan_step(acc, level):
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values):
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return once(numbers, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as an array of ``start``, ``end`` and ``value`` structs."""

    def build_span(value, end):
        return struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values):
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _prefix_scan(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)),
            add,
        )
        return zip_with(
            values, when(size(values) > 0, ends).otherwise(array()), build_span
        )

    return once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _with_sorted_spans(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func(sorted_spans, max_ends)`` with the spans sorted by start and the running maximum of their ends."""
    fields = ("start", "end", "replacement")
    sorted_expr = sort_array(
        transform(
            spans, lambda span: struct(*(span[name].alias(name) for name in fields))
        )
    )
    return once(
        sorted_expr,
        lambda sorted_spans: once(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: func(sorted_spans, max_ends),
        ),
    )


def outside(candidates: Column, spans: Column) -> Column:
    """Return the candidate matches that overlap none of ``spans``, using one binary search per match."""

    def filter_matches(sorted_spans, max_ends):
        def has_no_overlap(match):
            def search_step(position, level):
                probe = position + call_function("shiftleft", lit(1), level)
                return when(
                    get(sorted_spans, probe - 1)["start"] < match["end"], probe
                ).otherwise(position)

            levels = sequence(log2(size(sorted_spans) + 1).cast("int"), lit(0))
            return (
                coalesce(
                    get(max_ends, aggregate(levels, lit(0), search_step) - 1), lit(0)
                )
                <= match["start"]
            )

        return F.filter(candidates, has_no_overlap)

    return _with_sorted_spans(spans, filter_matches)


def _substring_from_chunks(chunks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from the chunks that cover it, to avoid scanning the full text from the start each time."""
    covering_chunks = F.slice(
        chunks,
        (start / _CHUNK_SIZE).cast("int") + 1,
        (length / _CHUNK_SIZE).cast("int") + 2,
    )
    return substr(array_join(covering_chunks, ""), start % _CHUNK_SIZE + 1, length)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of ``text`` with its ``replacement``. A span that starts inside another only extends it."""

    def rebuild_text(sorted_spans, max_ends):
        def join_segments(chunks):
            def build_segment(span, i):
                prev_end = coalesce(get(max_ends, i - 1), lit(0))
                prefix = _substring_from_chunks(
                    chunks, prev_end, span["start"] - prev_end
                )
                return when(
                    span["start"] >= prev_end, concat(prefix, span["replacement"])
                )

            return array_join(transform(sorted_spans, build_segment), "")

        suffix = substr(text, coalesce(array_max(max_ends), lit(0)) + 1)
        return concat(
            once(
                regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0),
                join_segments,
            ),
            suffix,
        )

    return _with_sorted_spans(spans, rebuild_text)
