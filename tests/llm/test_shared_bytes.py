import hashlib
import os
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.accumulators import AddingAccumulatorParam

from shoptrail.llm.ragged import unpack_ragged
from shoptrail.llm.shared_bytes import (
    _Matcher,
    remove_shared_bytes,
    shared_bytes_report,
)
from shoptrail.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_rows,
    generate_overlapping_rows,
    generate_words,
    collect_records,
    mask_to_spans,
)

SAMPLE_BYTES = st.sampled_from(b"\x00a\xff")


def brute_force(rows, length):
    """Return the retained bytes and the per-byte removal mask for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = [False] * len(data)
        for start, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[start : start + length] = [True] * length
        seen.update(substrings)
        result[doc_id] = (
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
            removal_mask,
        )
    return result


@settings(deadline=None)
@given(
    st.lists(SAMPLE_BYTES, max_size=40).map(bytes),
    st.integers(1, 6),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, limit):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected
    depth_limited_array = build_suffix_array(data, limit)
    assert [text[start : start + limit] for start in depth_limited_array] == [
        suffix[:limit] for suffix in suffixes
    ]
    assert build_lcp_array(data, depth_limited_array, limit).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.tuples(SAMPLE_BYTES, SAMPLE_BYTES, SAMPLE_BYTES), min_size=1),
        min_size=1,
        max_size=11,
    )
)
def test_merge_runs_finds_first_occurrence_of_each_string(runs):
    strings = [string for run in runs for string in sorted(run)]
    run_ids = np.repeat(np.arange(len(runs)), [len(run) for run in runs])
    assert merge_runs(np.array(strings, np.uint8), run_ids).tolist() == [
        strings.index(string) for string in strings
    ]


def test_shard_local_matches_are_distributed_across_runs():
    rng = random.Random(3)
    texts = [" ".join(generate_words(rng, 20)) for _ in range(400)] * 2
    shard = pa.table({"doc_id": range(len(texts)), "text": texts})
    matcher = _Matcher(length=50, buckets=10)
    all_shared = pa.array(
        [b"\x01" * len(flags) for flags in matcher.screen(shard)["holders"].to_pylist()]
    )
    sizes = [
        len(local_matches)
        for local_matches in matcher.sort(shard, all_shared)["settled"].to_pylist()
    ]
    assert 0 < max(sizes) < sum(sizes) / 10


@pytest.mark.parametrize(
    "length, shard_bytes", [(50, 30_000), (50, 1 << 22), (13, 60_000), (2, 100_000)]
)
def test_matches_brute_force(spark, length, shard_bytes):
    rows = generate_overlapping_rows(length) + edge_case_rows()
    result = collect_by_id(
        remove_shared_bytes(documents(spark, rows), length, shard_bytes=shard_bytes)
    )
    expected = brute_force(rows, length)
    assert result.keys() == expected.keys()
    for doc_id, (retained_bytes, removal_mask) in expected.items():
        row = result[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["removed"]) == (
            len(removal_mask),
            sum(removal_mask),
            mask_to_spans(removal_mask),
        )
        assert row["kept"] == retained_bytes


@pytest.mark.parametrize("shard_bytes", [30, 1 << 22])
def test_matches_require_lower_id_and_respect_document_boundaries(spark, shard_bytes):
    rows = [
        (1, "abc"),
        (2, "def"),
        (3, "abcdef"),
        (4, "wxyzwxyz"),
        (4, "wxyzwxyz"),
        (None, "-cdef-"),
        (None, "1234"),
    ]
    result = collect_records(
        remove_shared_bytes(documents(spark, rows), length=4, shard_bytes=shard_bytes)
    )
    assert sorted(row["kept"] for row in result) == [
        b"--",
        b"1234",
        b"abc",
        b"abcdef",
        b"def",
        *[b"wxyzwxyz"] * 2,
    ]


def test_boilerplate_in_varied_contexts_does_not_skew_merges(spark, monkeypatch):
    rng = random.Random(0)
    contexts = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(300)]
    rows = [
        (
            n,
            f"{rng.choice(contexts)}all rights reserved by nobody{rng.choice(contexts)}",
        )
        for n in range(4000)
    ]
    merge_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_merge = _Matcher.merge

    def merge_spy(matcher, runs):
        merge_sizes.add([len(unpack_ragged(runs["sorted"], np.uint16)[0])])
        return original_merge(matcher, runs)

    monkeypatch.setattr(
        _Matcher, "merge", property(lambda matcher: partial(merge_spy, matcher))
    )
    result = collect_by_id(
        remove_shared_bytes(documents(spark, rows), shard_bytes=40_000)
    )
    assert all(
        result[doc_id]["kept"] == retained_bytes
        for doc_id, (retained_bytes, _) in brute_force(rows, 50).items()
    )
    assert max(merge_sizes.value) < 3 * np.mean(merge_sizes.value)


def test_long_duplicate_is_removed_except_for_inserted_byte(spark):
    text = (
        " ".join(generate_words(random.Random(0), 120_000))
        .encode("ascii", "replace")
        .decode()
    )
    rows = [(1, text), (2, text), (3, f"{text[:300_000]}#{text[300_000:]}"), (4, text)]
    result = collect_by_id(remove_shared_bytes(documents(spark, rows)))
    assert [result[doc_id]["kept"] for doc_id in (1, 2, 3, 4)] == [
        text.encode(),
        b"",
        b"#",
        b"",
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "nothing here is shared, although this text is long enough")]],
)
def test_removes_nothing_when_corpus_has_no_matches(spark, rows):
    assert [
        row["n_removed"]
        for row in collect_records(remove_shared_bytes(documents(spark, rows)))
    ] == [0] * len(rows)


def test_report_on_sample_corpus(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result = collect_by_id(shared_bytes_report(spark, sample_dir))
    for doc_id, (retained_bytes, removal_mask) in brute_force(
        zip(table["doc_id"], table["text"]), 50
    ).items():
        assert (result[doc_id]["n_removed"], result[doc_id]["n_spans"]) == (
            sum(removal_mask),
            len(mask_to_spans(removal_mask)),
        )
        assert (
            result[doc_id]["kept_sha256"] == hashlib.sha256(retained_bytes).hexdigest()
        )
