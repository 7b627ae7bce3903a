from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.corpus import get_tokenizer_path
from shoptrail.llm.double_array import DoubleArrayTrie
from shoptrail.llm.sentence_pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    piece_round_trip,
)
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_overlapping_rows,
    collect_records,
)

TEXTS = st.lists(st.text() | st.text(" \n▁etaoinshé語𠀀😀"), min_size=1, max_size=5)
# Appending this protobuf field to a model file sets the model type to Unigram.
AS_UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path("piece_bpe_32k.model", None)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes() + AS_UNIGRAM
    )


@pytest.fixture(scope="module")
def plain_viterbi(library):
    normal_piece_ids = range(
        library.piece_to_id("<0xFF>") + 1, library.get_piece_size()
    )
    vocab = {
        library.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in normal_piece_ids
    }
    fallback_score = min(map(library.get_score, normal_piece_ids)) - 10

    def encode(text):
        text = f" {text}" if text else ""
        paths = [(0.0, [])]
        for end in range(1, len(text) + 1):
            matches = [
                (start, vocab[text[start:end]])
                for start in range(end)
                if text[start:end] in vocab
            ]
            candidates = [
                (
                    paths[start][0] + library.get_score(piece_id),
                    [*paths[start][1], piece_id],
                )
                for start, piece_id in matches
            ]
            fallback_ids = [
                library.piece_to_id(f"<0x{byte:02X}>")
                for byte in text[end - 1].encode()
            ]
            paths.append(
                max(
                    [
                        *candidates,
                        (paths[-1][0] + fallback_score, paths[-1][1] + fallback_ids),
                    ],
                    key=lambda path: path[0],
                )
            )
        return paths[-1][1]

    return encode


@settings(deadline=None)
@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4)),
    st.text("ab\x00ÿ", max_size=20),
    st.integers(0, 20),
)
def test_trie_finds_all_keys_within_row_boundaries(keys, text, boundary):
    values = {key.encode(): index for index, key in enumerate(keys)}
    data = text.encode()
    boundary = min(boundary, len(data))
    matches = DoubleArrayTrie.of(values).matches(
        np.frombuffer(data, np.uint8), np.array([0, boundary, len(data)])
    )
    spans = [
        (start, end)
        for end in range(len(data) + 1)
        for start in range(end)
        if not start < boundary < end
    ]
    assert sorted(zip(*matches)) == sorted(
        (a, b, values[data[a:b]]) for a, b in spans if data[a:b] in values
    )


@settings(deadline=None)
@given(TEXTS)
def test_encoding_matches_reference_viterbi_and_round_trips(
    model, plain_viterbi, texts
):
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == [plain_viterbi(text) for text in texts]
    assert model.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_sentencepiece_library(model, library):
    texts = [
        "Hello world",
        "The quick fox jumps.",
        "tokenisation\tand\nbytes𠀀",
        "Übermäßig déjà vu",
        "a",
        "",
    ]
    encoded = model.encode(pa.array(texts)).to_pylist()
    assert encoded == library.encode(texts)
    assert [library.decode(ids) for ids in encoded[:-1]] == texts[:-1]


def test_edge_case_rows_round_trip(spark, model):
    rows = (
        generate_overlapping_rows(1, 10)
        + edge_case_rows()
        + [(None, "  no id "), (3000, "twice"), (3000, "twice")]
    )
    result = collect_records(
        decode_pieces(encode_pieces(documents(spark, rows), model), model)
    )
    assert sorted((row["doc_id"] or 0, row["text"]) for row in result) == sorted(
        (i or 0, t or "") for i, t in rows
    )
    assert all(bool(row["ids"]) == bool(row["text"]) for row in result)


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [library.bos_id(), word_id, word_id, library.eos_id()],
        [word_id, None],
        [word_id, 10**6],
        [lead_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        [(*row, "stale") for row in enumerate(id_lists)],
        "n int, ids array<int>, text string",
    )
    decoded_df = decode_pieces(encoded_df, model).orderBy("n")
    assert [row["text"] for row in collect_records(decoded_df)] == [
        "",
        "",
        "the the",
        "the ⁇ ",
        "the ⁇ ",
        "�",
    ]


def test_empty_table(spark, model):
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()


def test_all_sample_documents_round_trip(spark, sample_dir):
    assert (
        piece_round_trip(spark, sample_dir)
        .selectExpr("bool_and(restored AND n_ids > 0)")
        .first()[0]
    )
