"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from shoptrail.llm.text_spans import matches, once


@dataclass(frozen=True)
class Identifier:
    """A PII entity type, defined by a Java regex ``pattern`` and a ``valid`` predicate on its matches.

    If ``clues`` is set, texts that contain none of its characters skip the regex search.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = isnotnull
    clues: str = ""

    def spans(self, text: Column) -> Column:
        """Return an array of (``kind``, ``start``, ``end``, ``value``, ``replacement``) structs, ordered by start."""
        valid_spans = transform(
            F.filter(
                matches(text, self.pattern), lambda match: self.valid(match["value"])
            ),
            lambda match: build_span(self.kind, match, lit(f"[{self.kind.upper()}]")),
        )
        if not self.clues:
            return valid_spans
        passes_prefilter = greatest(
            lit(False), *(text.contains(char) for char in self.clues)
        )
        return when(passes_prefilter, valid_spans).otherwise(array())


def build_span(kind: str, match: Column, replacement: Column) -> Column:
    match_fields = (match[name].alias(name) for name in ("start", "end", "value"))
    return struct(
        lit(kind).alias("kind"), *match_fields, replacement.alias("replacement")
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(number: Column) -> Column:
    def luhn_term(digit, index):
        weighted = digit * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits):
        terms = transform(split(reverse(digits), "").cast("array<int>"), luhn_term)
        return length(digits).between(13, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return once(_extract_digits(number), has_valid_length_and_checksum)


def _is_phone(number: Column) -> Column:
    return length(_extract_digits(number)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear on long runs of
# letters or digits, and prevent a stack overflow when a group repeats many times.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues="@",
    ),
    Identifier(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Identifier("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, clues="+"),
)


def find_identifier_spans(
    text: Column, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> Column:
    """Return all identifier spans, grouped by kind and then ordered by start. Different kinds may overlap."""
    return concat(*(identifier.spans(text) for identifier in identifiers))
