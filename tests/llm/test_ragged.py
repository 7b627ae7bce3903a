import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.hashing import rolling_hashes
from shoptrail.llm.ragged import lengths_to_bounds, packed_counts, unpack_counts
from shoptrail.llm.words import WordBatch
from tests.llm.samples import split_words

COUNTS = st.integers(0, 2**63 - 1) | st.sampled_from(
    [0, 127, 128, 2**14 - 1, 2**14, 2**56]
)


@settings(deadline=None)
@given(st.lists(st.lists(st.lists(COUNTS, min_size=2, max_size=2))))
def test_packed_counts_round_trip_per_row(rows):
    matrix = np.array([pair for row in rows for pair in row], np.int64).reshape(-1, 2)
    column = packed_counts(
        matrix, lengths_to_bounds(np.array([len(row) for row in rows], np.int64))
    )
    assert [
        unpack_counts(column[index : index + 1], 2).tolist()
        for index in range(len(rows))
    ] == rows


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "\x00", "é", "x" * 7, "x" * 31, " ", "\n", "\x0b"])
        ).map("".join)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    batch = WordBatch(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(batch.bounds).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, batch.hashes))) == len(set(words)) == len(set(batch.hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 1)), st.integers(1, 25))
def test_rolling_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
