import struct
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.corpus import get_tokenizer_path
from shoptrail.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
    packed_documents,
)
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_overlapping_rows,
    collect_records,
)

EDGE_CASE_TEXTS = [
    "it's  a   gap \n\n it 's\t x ",
    "a    b   c\x85 \x1f d é  é 語  語",
    "x <|endoftext|> y  <|endoftext|><|endoftext|>z",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path("byte_bpe_50k.json", None)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def validate_and_group_sequences(chunks, capacity):
    """Group chunks by sequence, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        preceding_chunks = sequences[chunk["sequence_id"]]
        assert (
            chunk["offset"]
            == sum(other["length"] for other in preceding_chunks)
            <= capacity - chunk["length"]
        )
        preceding_chunks.append(chunk)
    return sequences


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_best_fit_selects_fullest_bin_that_fits(case):
    capacity, lengths = case
    bin_usage = []
    for length, (bin_index, offset) in zip(lengths, pack_best_fit(lengths, capacity)):
        assert offset == max(
            (size for size in bin_usage if size + length <= capacity), default=0
        )
        bin_usage += [0] * (offset == 0)
        assert bin_usage[bin_index] == offset
        bin_usage[bin_index] += length


def test_chunks_match_tokenizer_ids(spark, tokenizer_path, ids_of):
    exact_fit = " a" * 47
    rows = (
        generate_overlapping_rows(2, 30)
        + edge_case_rows()
        + list(enumerate([*EDGE_CASE_TEXTS, exact_fit], 7000))
    )
    rows += [(None, "no id"), (8000, "twice"), (8000, "twice")]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), tokenizer_path, capacity=48),
        48,
        batch_pieces=500,
    )
    chunks = collect_records(packed_df)
    expected = [
        (doc_id or 0, start, len(ids), as_bytes(ids[start : start + 48]))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 48)
    ]
    assert sorted(
        (c["doc_id"] or 0, c["start"], c["doc_tokens"], c["ids"]) for c in chunks
    ) == sorted(expected)

    sequences = validate_and_group_sequences(chunks, 48)
    assembled = collect_records(assemble_sequences(packed_df, 48, pad_id=9))
    assert len(assembled) == len(sequences)
    for row in assembled:
        assert as_bytes(row["ids"][: row["n_tokens"]]) == b"".join(
            c["ids"] for c in sequences[row["sequence_id"]]
        )
        assert set(row["ids"][row["n_tokens"] :]) <= {9}


@pytest.mark.parametrize("n_words, padded", [(0, 1), (2, 16), (3, 4), (8, 16)])
def test_power_of_two_length_is_not_padded(spark, tokenizer_path, n_words, padded):
    chunks_df = tokenize_and_chunk(
        documents(spark, [(1, " a" * n_words)]), tokenizer_path, capacity=16
    )
    (row,) = collect_records(assemble_sequences(pack_chunks(chunks_df, 16), 16))
    assert (row["n_tokens"], len(row["ids"])) == (n_words + 1, padded)


def test_empty_table(spark, tokenizer_path):
    assert assemble_sequences(
        pack_chunks(tokenize_and_chunk(documents(spark, []), tokenizer_path))
    ).isEmpty()


def test_packs_sample_corpus_with_low_padding_overhead(spark, sample_dir, ids_of):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    chunks = collect_records(packed_documents(spark, sample_dir))
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(chunk["length"] for chunk in chunks)
        == n_tokens
        > 0.98 * 1024 * len(validate_and_group_sequences(chunks, 1024))
    )
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            as_bytes(
                tokens_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
            )
        )
