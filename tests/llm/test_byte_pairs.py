import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.byte_pairs import encode_texts, load_encoders
from shoptrail.llm.corpus import get_tokenizer_path

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "'s",
        "'ll",
        "the",
        "ing",
        "\xa0",
        "\x85",
        "\u2003",
        "<|endoftext|>",
        *"語7",
    ]
)
TEXTS = st.lists(
    st.lists(
        TEXT_FRAGMENTS
        | st.characters(max_codepoint=0x2FF)
        | st.characters(codec="utf-8")
    ).map("".join)
)


@pytest.mark.parametrize(
    ("name", "has_ranks"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, has_ranks):
    path = get_tokenizer_path(name, None)
    reference_tokenizer = Tokenizer.from_file(path)
    encoders = load_encoders(path)
    assert (encoders[1] is not None) == has_ranks

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_ids_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            encode_texts(*encoders, pa.array(texts, pa.string())).to_pylist()
            == expected
        )

    assert_ids_match()


def test_encodes_very_long_words_and_whitespace_runs():
    tokenizer, rank_encoder = load_encoders(
        get_tokenizer_path("byte_bpe_50k.json", None)
    )
    text = "a " + "b" * 100_000 + " " * 1_100_000 + "c"
    assert encode_texts(tokenizer, rank_encoder, pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]
