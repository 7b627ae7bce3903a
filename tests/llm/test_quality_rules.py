import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, ln, rand

from shoptrail.llm.quality_rules import (
    SIGNALS,
    calibrate_cutoffs,
    evaluate_quality,
    keep_good_documents,
    max_allowed_failures,
    quality_verdicts,
)
from tests.llm.samples import (
    collect_by_id,
    documents,
    create_labels_df,
    edge_case_rows,
    generate_overlapping_rows,
    generate_words,
    collect_records,
    split_words,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_signals_match_brute_force(spark):
    extra_rows = [
        (7000, "a\n\n \n \na\na \na\r\n<#*$%&|>\n<#*$%&|>"),
        (7001, "a"),
        (None, "a a a a a a"),
    ]
    rows = generate_overlapping_rows(5) + edge_case_rows() + extra_rows
    result = collect_by_id(
        evaluate_quality(documents(spark, rows), create_labels_df(spark, []))
    )
    for doc_id, text in rows:
        expected = brute_force(text)
        assert {name: result[doc_id][name] for name in expected} == expected
        assert result[doc_id]["kept"] != expected["base_failed"]


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 300, 2000])
@pytest.mark.parametrize("level", [0.05, 1e-7])
def test_binomial_bound_is_exact(trials, level):
    risk = Fraction(1, 20)
    probabilities = (
        math.comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
        for k in range(trials // 10 + 1)
    )
    assert (
        max_allowed_failures(trials, 0.05, level)
        == sum(tail <= level for tail in accumulate(probabilities)) - 1
    )


def test_binomial_bound_matches_normal_approximation_for_large_holdout():
    trials = 10**9
    normal_approximation = trials * 0.05 - 1.959964 * math.sqrt(trials * 0.05 * 0.95)
    assert max_allowed_failures(trials, 0.05, 0.025) == pytest.approx(
        normal_approximation, abs=3
    )


def test_cutoffs_bound_false_rejection_rate_when_classes_overlap(spark):
    """The symbol-to-word ratio is exponentially distributed with a per-stratum mean, tripled for low-quality rows."""
    means = {
        str(stratum): mean for stratum, mean in enumerate(np.linspace(0.01, 0.12, 30))
    }
    mean = lit(list(map(float, means.values())))[expr("int(id % 30)")] * expr(
        "if(id < 45000, 1, 3)"
    )
    df = spark.range(0, 135_000, 1, 4).selectExpr(
        "*", "id AS doc_id", "string(id % 30) AS stratum"
    )
    default_signals = dict.fromkeys(SIGNALS, lit(0)) | {
        "n_words": lit(1000),
        "base_failed": lit(False),
    }
    signals_df = df.withColumns(
        default_signals | {"n_symbols": -1000 * mean * ln(rand(0))}
    )
    labels_df = df.selectExpr("doc_id", "int(id < 45000) AS quality")
    cutoffs = collect_records(
        calibrate_cutoffs(signals_df, labels_df, risk=0.05, confidence=0.95)
    )
    false_rejection_rates = [
        math.exp(-row["symbols"] / means[row["stratum"]]) for row in cutoffs
    ]
    assert 0.01 < max(false_rejection_rates) <= 0.05
    assert len({row["symbols"] for row in cutoffs}) >= 5


def test_cutoffs_apply_only_to_strata_with_enough_labels(spark):
    rng = random.Random(0)
    rows = [
        (n, (" ", "## ")[n % 5 == 0].join(generate_words(rng, 30))) for n in range(300)
    ] + [(None, "a b c d e f g h i j")]
    docs_df = documents(spark, rows + rows[1:2]).withColumn(
        "lang", expr("if(doc_id < 280, NULL, 'rare')")
    )
    labels_df = create_labels_df(
        spark, [(n, int(n % 5 > 0)) for n in range(20, 300)] + [(None, 1), (0, None)]
    )
    filtered_df = keep_good_documents(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    expected = [n for n in range(300) if n % 5 or n >= 280] + [1, None]
    assert Counter(row["doc_id"] for row in collect_records(filtered_df)) == Counter(
        expected
    )


def test_empty_table(spark):
    assert evaluate_quality(
        documents(spark, []), create_labels_df(spark, [(1, 1)])
    ).isEmpty()


def test_verdicts_on_sample_corpus(spark, sample_dir):
    result = collect_by_id(quality_verdicts(spark, sample_dir))
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_rows = [(label["quality"], result[label["doc_id"]]) for label in labels]
    assert (
        np.mean(
            [
                row["kept"]
                for quality, row in labelled_rows
                if quality and not row["base_failed"]
            ]
        )
        > 0.95
    )
    assert (
        np.mean([row["kept"] for quality, row in labelled_rows if not quality]) < 0.35
    )
