import hashlib
import random

import pyarrow.parquet as pq
import pytest

from shoptrail.llm.repeated_passages import (
    remove_repeated_passages,
    repeated_passage_report,
)
from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_rows,
    generate_overlapping_rows,
    generate_words,
    collect_records,
    mask_to_spans,
    split_words,
)


def brute_force(rows, window):
    """Return the retained words and the per-word removal mask for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(ngram)
        result[doc_id] = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ], removal_mask
    return result


@pytest.mark.parametrize(
    "window, shard_bytes", [(20, 30_000), (20, 1 << 22), (7, 50_000), (1, 100_000)]
)
def test_matches_brute_force(spark, window, shard_bytes):
    rows = generate_overlapping_rows(window) + edge_case_rows()
    result = collect_by_id(
        remove_repeated_passages(
            documents(spark, rows), window, shard_bytes=shard_bytes
        )
    )
    expected = brute_force(rows, window)
    assert result.keys() == expected.keys()
    for doc_id, (retained_words, removal_mask) in expected.items():
        row = result[doc_id]
        assert split_words(row["text"]) == retained_words
        assert (row["n_words"], row["n_removed"], row["removed"]) == (
            len(removal_mask),
            sum(removal_mask),
            mask_to_spans(removal_mask),
        )


def test_detects_only_full_window_matches_at_every_alignment(spark):
    rng, rows = random.Random(1), []
    for offset in range(12):
        for length in (19, 20):
            passage = generate_words(rng, length)
            rows.append(
                (
                    len(rows),
                    " ".join([*(f"a{i}" for i in range(offset)), *passage, "first"]),
                )
            )
            rows.append((len(rows), " ".join(["b", "b", "b", *passage, "second"])))
    result = collect_by_id(
        remove_repeated_passages(documents(spark, rows), shard_bytes=1000)
    )
    assert [result[doc_id]["n_removed"] for doc_id in range(len(rows))] == [
        0,
        0,
        0,
        20,
    ] * 12


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, " a  b\tc\n"), (2, "\nx\t\ta b c  y\n\nz a\nb\nc ")]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, rows), window=3, carry=["lang"])
    )
    assert [(row["text"], row["lang"]) for row in (result[1], result[2])] == [
        (" a  b\tc\n", "en"),
        ("\nx\t\ty\n\nz ", "en"),
    ]


def test_keeps_one_copy_of_duplicate_rows_and_orders_null_ids_last(spark):
    rows = [(None, "a b c"), (9, "a b c"), (4, "d e f"), (4, "d e f"), (None, "g h i")]
    result = collect_records(
        remove_repeated_passages(documents(spark, rows), window=3, shard_bytes=40)
    )
    assert sorted((row["doc_id"] or 0, row["text"]) for row in result) == [
        (0, ""),
        (0, "g h i"),
        (4, ""),
        (4, "d e f"),
        (9, "a b c"),
    ]


def test_keeps_one_copy_of_row_duplicated_across_shards(spark):
    rows = [(3, "a b c d")] * 300 + [(5, "x b c d")]
    result = collect_records(
        remove_repeated_passages(documents(spark, rows), window=3, shard_bytes=1000)
    )
    assert sorted(row["text"] for row in result) == [""] * 299 + ["a b c d", "x "]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_when_corpus_has_no_full_window(spark, rows):
    assert [
        row["n_removed"]
        for row in collect_records(remove_repeated_passages(documents(spark, rows)))
    ] == [0] * len(rows)


def test_report_on_sample_corpus(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result = collect_by_id(repeated_passage_report(spark, sample_dir))
    for doc_id, (retained_words, removal_mask) in brute_force(
        zip(table["doc_id"], table["text"]), 20
    ).items():
        assert result[doc_id]["n_removed"] == sum(removal_mask)
        assert (
            result[doc_id]["kept_sha256"]
            == hashlib.sha256(" ".join(retained_words).encode()).hexdigest()
        )
