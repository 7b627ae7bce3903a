"""Detect and redact personal data (PII) and the terms that disclose it, using only built-in Spark functions.

The protected entities are the direct identifiers found in the texts. Following Sánchez and Batet (2016), a term's
disclosure ratio is PMI(entity, term) / IC(entity), the fraction of the entity's information content that it reveals.
Both quantities are estimated from the document frequencies of the entity, the term, and their co-occurrence. The
ratio is 1 for a term that never occurs without the entity. In documents that contain an entity, a term that reaches
the disclosure threshold is generalised to its prefix, or redacted if the prefix might also reach the threshold.

Most entities occur in a single document, where every word unique to that document has a ratio of 1. Frequencies
can't distinguish a name from a rare word in that case, so the term must also match one of the entity's own tokens.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import read_corpus, select_texts
from shoptrail.llm.identifiers import (
    IDENTIFIERS,
    Identifier,
    find_identifier_spans,
    build_span,
)
from shoptrail.llm.text_spans import matches, outside, replace_spans
from shoptrail.operators.joins import join_dimension
from shoptrail.operators.partitions import repartition_small_scan
from shoptrail.workspace import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
LETTERS_OR_DIGITS_PATTERN = r"[\p{L}\p{M}]+|\p{N}+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
STEM_LENGTH = 3


def _explode_terms() -> Column:
    return explode(
        array_distinct(regexp_extract_all("text", lit(TERM_PATTERN), 0))
    ).alias("term")


def _stem() -> Column:
    return substring("term", 1, STEM_LENGTH).alias("stem")


def _fold_case(col_name: str) -> Column:
    # Use upper case because it makes "ß" match "ss", which lower case does not.
    return upper(col_name).alias("folded")


def _extract_entity_mentions(flagged: DataFrame) -> DataFrame:
    """Return each ``row`` and identifier ``value`` with its ``entity`` key and document frequency ``n_entity``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they share a key. This
    limits join fan-out: a copied list of a thousand addresses is joined to its terms once, not a thousand times.
    """
    mentions = flagged.select(
        "row", explode(array_distinct("spans.value")).alias("value")
    )
    entities = mentions.groupBy("value").agg(
        bit_xor(xxhash64("row")).alias("entity"), count("*").alias("n_entity")
    )
    return materialize(join_dimension(mentions, entities, "value"), "entities")


def _extract_entity_parts(mentions: DataFrame) -> DataFrame:
    """Return each ``entity`` with its case-folded tokens (``folded``): its terms and their letter or digit runs."""
    parts = array_union(
        *(
            regexp_extract_all("value", lit(pattern), 0)
            for pattern in (TERM_PATTERN, LETTERS_OR_DIGITS_PATTERN)
        )
    )
    return (
        mentions.select("entity", explode(parts).alias("part"))
        .select("entity", _fold_case("part"))
        .distinct()
    )


def _find_revealing_terms(
    texts: DataFrame,
    entity_terms: DataFrame,
    entity_parts: DataFrame,
    threshold: float,
    min_support: int,
) -> DataFrame:
    """Return the ``entity`` and ``term`` pairs that reach the disclosure threshold, with a ``stem_is_safe`` flag."""
    info_content = math.log(max(texts.count(), 1)) - ln("n_entity")

    def is_revealing(n_both: Column, n_term: Column) -> Column:
        return (info_content > 1e-12) & (
            info_content + ln(n_both / n_term) >= threshold * info_content
        )

    term_counts = materialize(
        texts.select(_explode_terms()).groupBy("term").agg(count("*").alias("n_term")),
        "terms",
    )
    pair_counts = entity_terms.groupBy("entity", "n_entity", "term").agg(
        count("*").alias("n_both")
    )
    entity_parts = entity_parts.withColumn("is_part", lit(True))
    pair_counts = pair_counts.select("*", _fold_case("term")).join(
        entity_parts, ["entity", "folded"], "left"
    )
    candidates = pair_counts.filter(
        col("is_part") | (col("n_both") >= min_support)
    ).drop("folded", "is_part")
    candidates = join_dimension(candidates, term_counts, "term", keys_from=entity_terms)
    revealing_terms = materialize(
        candidates.filter(is_revealing(col("n_both"), col("n_term"))), "disclosures"
    )

    # Assume the worst case: a stem occurs only as often as its most frequent term, with maximal entity overlap.
    stem_counts = term_counts.groupBy(_stem()).agg(F.max("n_term").alias("n_stem"))
    is_safe = (col("stem") != col("term")) & ~is_revealing(
        least("n_entity", "n_stem"), col("n_stem")
    )
    return join_dimension(
        revealing_terms.select("*", _stem()), stem_counts, "stem"
    ).select("entity", "term", is_safe.alias("stem_is_safe"))


def _find_term_spans(
    texts: DataFrame, flagged: DataFrame, threshold: float, min_support: int
) -> DataFrame:
    """Return the ``term_spans`` of each flagged ``row`` that has revealing terms outside its identifier spans."""
    mentions = _extract_entity_mentions(flagged)
    entity_terms = flagged.join(mentions.drop("value").distinct(), "row")
    entity_terms = entity_terms.select("row", "entity", "n_entity", _explode_terms())
    revealing_terms = _find_revealing_terms(
        texts, entity_terms, _extract_entity_parts(mentions), threshold, min_support
    )
    redactions = join_dimension(entity_terms, revealing_terms, ["entity", "term"])
    replacement = when(bool_and("stem_is_safe"), concat(_stem(), lit("…"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    redactions = materialize(
        redactions.groupBy("row", "term").agg(replacement.alias("replacement")), "risks"
    )

    non_identifier_terms = explode(
        outside(matches(col("text"), TERM_PATTERN), col("spans"))
    ).alias("match")
    occurrences = (
        flagged.join(redactions, "row", "left_semi")
        .select("row", non_identifier_terms)
        .withColumn("term", col("match.value"))
    )
    spans = sort_array(
        collect_list(build_span(TERM_KIND, col("match"), col("replacement")))
    )
    return (
        occurrences.join(redactions, ["row", "term"])
        .groupBy("row")
        .agg(spans.alias("term_spans"))
    )


def find_personal_data(
    docs: DataFrame,
    identifiers: Sequence[Identifier] = IDENTIFIERS,
    threshold: float = 0.9,
    min_support: int = 2,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``carry`` columns and the sensitive ``spans`` for each input row.

    A span has ``kind``, ``start``, ``end``, ``value`` and ``replacement``. Identifier spans come first, ordered by
    kind and start. They are followed by terms with a disclosure ratio of at least ``threshold`` for any of the
    document's identifiers, however rare the identifier is. Such a term must either match one of the identifier's
    tokens (case-insensitively) or co-occur with it in at least ``min_support`` documents; a value of 1 flags every
    rare word in the document. Terms are runs of letters and digits, counted without normalisation. A document
    without identifiers has no spans.

    Null text is treated as empty, and texts are never truncated. Every row is counted and returned, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces an empty result.
    """
    texts = repartition_small_scan(select_texts(docs, *carry))
    # Wrap the search in a generator so the optimizer doesn't inline it into every filter on its result.
    scanned = texts.withColumn(
        "spans", explode(array(find_identifier_spans(col("text"), identifiers)))
    )
    flagged = scanned.filter("size(spans) > 0").withColumn(
        "row", monotonically_increasing_id()
    )
    flagged = materialize(flagged, "flagged")
    with_terms = flagged.join(
        _find_term_spans(texts, flagged, threshold, min_support), "row", "left"
    )
    with_terms = with_terms.withColumn(
        "spans", concat("spans", coalesce("term_spans", array()))
    )
    return scanned.filter("size(spans) = 0").union(with_terms.select(*scanned.columns))


def redact_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Redact the spans found by ``find_personal_data`` in ``text``, returning ``n_spans`` instead of ``spans``."""
    detected = find_personal_data(docs, **options).withColumn("n_spans", size("spans"))
    redacted_text = when(
        col("n_spans") > 0, replace_spans(col("text"), col("spans"))
    ).otherwise(col("text"))
    return detected.withColumn("text", redacted_text).drop("spans")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers by kind, and list all its sensitive spans without their values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [identifier.kind for identifier in IDENTIFIERS]
    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
