"""Split a batch of texts into words within a single task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.hashing import span_hashes
from shoptrail.llm.ragged import to_list_array, packed, unpack_ragged

SPACE = ord(" ")


def in_range(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    """Return a mask of the bytes between ``min_char`` and ``max_char``, inclusive."""
    return data - np.uint8(ord(min_char)) <= ord(max_char) - ord(min_char)


class WordBatch:
    """A batch of texts split into words on ASCII whitespace (space and U+0009 to U+000D).

    ``data`` holds the concatenated bytes of the texts, each followed by a line feed, with per-text offsets in
    ``text_bounds``. ``starts`` and ``ends`` are the words' byte offsets into ``data``, and ``bounds`` holds the
    per-text offsets into ``starts``, ``ends`` and ``hashes``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        lines = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        self.data, self.text_bounds = unpack_ragged(lines, np.uint8)
        is_whitespace = (self.data == SPACE) | in_range(self.data, "\t", "\r")
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.hashes = span_hashes(self.data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)


def encode_by_word(
    data: np.ndarray,
    bounds: np.ndarray,
    split_mask: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Tokenise texts, calling ``encode`` on each distinct word only once.

    ``split_mask`` marks the bytes before which a text can be split without changing its tokens.
    """
    boundaries = np.append(split_mask, True)
    boundaries[bounds] = True
    boundaries = np.flatnonzero(boundaries)
    words = packed(data, boundaries).dictionary_encode()
    tokens = encode(words.dictionary).take(words.indices)
    return to_list_array(
        tokens.values, tokens.offsets.to_numpy()[np.searchsorted(boundaries, bounds)]
    )
