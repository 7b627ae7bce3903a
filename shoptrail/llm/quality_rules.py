"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two fixed base rules reject very short and very repetitive texts. Every other rule has a grid of candidate cutoffs.
Following Learn then Test (Angelopoulos et al., 2021), each combination of cutoffs defines a null hypothesis, "this
rejects more than ``risk`` of the stratum's good documents", which is checked with an exact binomial test on the
labelled holdout set. A weighted Bonferroni correction across combinations and strata makes the guarantee hold for
all certified combinations simultaneously, so the one with the fewest classification errors can be selected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    size,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import (
    Columns,
    map_column,
    aggregate_quality_labels,
    read_corpus,
    select_texts,
)
from shoptrail.llm.hashing import mix64, rolling_hashes, span_hashes
from shoptrail.llm.ragged import (
    window_coverage_mask,
    bounds_to_row_indices,
    count_true_per_row,
    positions_to_rows,
    window_starts,
)
from shoptrail.llm.words import WordBatch, in_range
from shoptrail.operators.joins import join_dimension
from shoptrail.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Candidate cutoffs for a rule, as multiples of its default cutoff. The last one disables the rule.
CUTOFF_MULTIPLIERS = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0, math.inf)
_DEFAULT_MULTIPLIER_INDEX = CUTOFF_MULTIPLIERS.index(1.0)


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document when the ratio of ``signal`` to ``per`` exceeds a cutoff."""

    name: str
    signal: str
    per: str
    customary: float

    def measure(self) -> Column:
        return col(self.signal) / greatest(self.per, lit(1))

    def lowest_passing_rung(self) -> Column:
        return sum(
            (self.measure() > self.customary * multiplier).cast("int")
            for multiplier in CUTOFF_MULTIPLIERS[:-1]
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.3),
    Rule("stutter", "n_stutters", "n_words", 0.2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("word_length", "word_chars", "n_words", 10.0),
)


def _text_scoped_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each hash with its text index so that keys only match within the same text."""
    return hashes ^ mix64(text_indices.astype(np.uint64))


def _count_lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    bounds = np.searchsorted(starts, words.text_bounds)
    keys = _text_scoped_keys(
        span_hashes(words.data, starts, ends), bounds_to_row_indices(bounds)
    )
    return np.diff(bounds), count_true_per_row(pd.Index(keys).duplicated(), bounds)


def _mark_repeated_words(words: WordBatch) -> np.ndarray:
    starts = window_starts(words.bounds, REPEAT_WINDOW)
    keys = _text_scoped_keys(
        rolling_hashes(words.hashes, REPEAT_WINDOW)[starts],
        positions_to_rows(starts, words.bounds),
    )
    return window_coverage_mask(
        starts[pd.Index(keys).duplicated(keep=False)], REPEAT_WINDOW, len(words)
    )


def _compute_batch_signals(texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    data, text_bounds = words.data, words.text_bounds
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.bounds]
    )
    is_adjacent_repeat = np.zeros(len(words) + 1, bool)
    is_adjacent_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_adjacent_repeat[words.bounds] = False
    n_lines, n_dup_lines = _count_lines(words)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes
        - count_true_per_row(in_range(data, "\x80", "\xbf"), text_bounds),
        "n_symbols": count_true_per_row(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), text_bounds
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": count_true_per_row(_mark_repeated_words(words), words.bounds),
        "n_lines": n_lines,
        "n_capitals": count_true_per_row(in_range(data, "A", "Z"), text_bounds),
        "n_stutters": count_true_per_row(is_adjacent_repeat, words.bounds),
    }


def max_allowed_failures(trials: int, risk: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1. ``alpha`` must be below 0.5.

    With at most k failures, the exact upper confidence bound on the failure rate does not exceed ``risk``.
    """
    mean = trials * risk
    # Terms more than 40 standard deviations below the mean underflow a double.
    min_k = max(0, int(mean - 40 * math.sqrt(mean)))
    failures = np.arange(min_k, int(mean))
    first_log_pmf = (
        math.lgamma(trials + 1)
        - math.lgamma(min_k + 1)
        - math.lgamma(trials - min_k + 1)
    )
    first_log_pmf += min_k * math.log(risk) + (trials - min_k) * math.log1p(-risk)
    log_ratios = np.log((trials - failures) / (failures + 1) * risk / (1 - risk))
    log_cdf = np.logaddexp.accumulate(np.cumsum(np.append(first_log_pmf, log_ratios)))
    return min_k + int(np.sum(log_cdf <= math.log(alpha))) - 1


def _choose_cutoffs(histogram: pd.DataFrame, risk: float, alpha: float) -> pd.DataFrame:
    """Select a stratum's cutoffs from its good and bad document counts, grouped by lowest passing cutoff indices."""
    pass_counts = np.zeros((2, *[len(CUTOFF_MULTIPLIERS)] * len(RULES)), np.int64)
    pass_counts[:, *(histogram[rule.name] for rule in RULES)] = (
        histogram[["good", "bad"]].to_numpy().T
    )
    for axis in range(1, pass_counts.ndim):
        pass_counts = pass_counts.cumsum(axis)
    n_good = int(histogram["good"].sum())
    false_rejects = n_good - pass_counts[0].ravel()
    false_accepts = pass_counts[1].ravel()
    grid_indices = np.indices(pass_counts.shape[1:]).reshape(len(RULES), -1)
    distance_from_default = np.abs(grid_indices - _DEFAULT_MULTIPLIER_INDEX).sum(axis=0)

    # Allocate half of alpha to the default cutoffs so that a small holdout set can still certify them.
    default_limit, other_limit = (
        max_allowed_failures(n_good, risk, alpha / 2 / n_tests)
        for n_tests in (1, len(distance_from_default))
    )
    is_certified = false_rejects <= np.where(
        distance_from_default == 0, default_limit, other_limit
    )
    is_certified[-1] = True
    best = np.lexsort(
        (
            distance_from_default,
            false_rejects,
            false_rejects + false_accepts,
            ~is_certified,
        )
    )[0]
    cutoffs = {
        rule.name: rule.customary * CUTOFF_MULTIPLIERS[idx]
        for rule, idx in zip(RULES, grid_indices[:, best])
    }
    holdout_stats = {"n_good": n_good, "n_good_rejected": false_rejects[best]}
    return pd.DataFrame(
        [{"stratum": histogram["stratum"].iloc[0]} | cutoffs | holdout_stats]
    )


def measure_signals(docs: DataFrame, stratum: str, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``extra_cols``, the ``SIGNALS`` and ``base_failed`` for each input row."""
    texts = select_texts(
        docs,
        coalesce(col(stratum).cast("string"), lit("")).alias("stratum"),
        *extra_cols,
    )
    signals = map_column(
        texts,
        "text",
        _compute_batch_signals,
        ", ".join(f"{name} bigint" for name in SIGNALS),
    )
    return signals.withColumn("base_failed", expr(BASE_FAILED))


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, risk: float, confidence: float
) -> DataFrame:
    """Return a cutoff per rule, ``n_good`` and ``n_good_rejected`` for each labelled ``stratum``.

    A stratum's task receives only pre-aggregated counts: at most one row per combination of candidate cutoffs.
    """
    holdout = signals.where("NOT base_failed").join(
        aggregate_quality_labels(labels), "doc_id"
    )
    histogram = holdout.groupBy(
        "stratum", *(rule.lowest_passing_rung().alias(rule.name) for rule in RULES)
    )
    is_good = col("quality") >= 0.5
    histogram = materialize(
        histogram.agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad")),
        "holdout",
    )
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)
    cutoff_fields = ", ".join(f"{rule.name} double" for rule in RULES)
    schema = f"stratum string, {cutoff_fields}, n_good bigint, n_good_rejected bigint"
    return histogram.groupBy("stratum").applyInPandas(
        lambda counts: _choose_cutoffs(counts, risk, alpha), schema
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Flag whether each row is ``kept``, using cutoffs calibrated on the documents in ``labels``.

    If the labelled documents are a random sample, then with probability ``confidence`` the cutoffs reject at most
    ``risk`` of the good documents that pass the base rules, in all strata simultaneously. A stratum with too few
    labels for that guarantee uses only the base rules. Each input row produces one row of ``doc_id``, ``stratum``,
    ``text_hash``, the ``SIGNALS``, ``base_failed``, ``kept`` and the names of its ``failed_rules``.

    Null text is treated as empty, so all its signals are 0 and it fails the base rules. Texts are never truncated.
    A null stratum is treated as "". A ratio equal to its cutoff passes. Rows with a null or duplicate id are
    evaluated normally. Null labels are ignored, and a document is good if at least half of its labels are positive.
    Other columns are ignored, and empty input produces an empty result.
    """
    signals = materialize(
        measure_signals(docs, stratum, xxhash64("text").alias("text_hash")), "signals"
    )
    cutoffs = materialize(
        calibrate_cutoffs(signals, labels, risk, confidence), "cutoffs"
    )
    violations = [when(rule.measure() > col(rule.name), rule.name) for rule in RULES]
    evaluated = join_dimension(signals, cutoffs, "stratum", "left").withColumn(
        "failed_rules", array_compact(array(*violations))
    )
    passes_rules = ~col("base_failed") & (size("failed_rules") == 0)
    return evaluated.select(
        *signals.columns, passes_rules.alias("kept"), "failed_rules"
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``evaluate_quality``, preserving all columns."""
    accepted = (
        evaluate_quality(docs, labels, **options)
        .where("kept")
        .select("doc_id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(accepted["doc_id"]) & (
        xxhash64(docs["text"]) == accepted["text_hash"]
    )
    return docs.join(accepted, join_condition, "left_semi")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and evaluate them against the cutoffs calibrated for its language."""
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluated.select("doc_id", *base_cols, "kept", "failed_rules")
