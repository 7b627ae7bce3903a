"""Sets of word shingles inside a task: making them, and comparing two blocks of them exactly."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from shoptrail.llm.hashing import mix64, rolling_hashes
from shoptrail.llm.link_classes import label_components
from shoptrail.llm.ragged import (
    lengths_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    count_true_per_row,
)
from shoptrail.llm.words import WordBatch

_COLUMNS_PER_BATCH = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of each text's distinct shingles, and their bounds. A text of fewer words is one shingle."""
    words = WordBatch(texts)
    n_words, gap = np.diff(words.bounds), width - 1
    spaced = np.insert(words.hashes, np.repeat(words.bounds[1:], gap), 0)
    counts = np.maximum(n_words - gap, n_words > 0)
    starts = concat_ranges(words.bounds[:-1] + gap * np.arange(len(counts)), counts)
    shingles = mix64(rolling_hashes(spaced, width)[starts])
    bounds = lengths_to_bounds(counts)
    first = ~pd.Index(
        shingles + bounds_to_row_indices(bounds).astype(np.uint64)
    ).duplicated()
    return shingles[first], lengths_to_bounds(count_true_per_row(first, bounds))


def set_digests(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit sums for each set, which together identify it."""
    return np.diff(
        np.insert(np.cumsum([elements, mix64(elements)], axis=1), 0, 0, axis=1)[
            :, bounds
        ]
    ).view(np.int64)


def meets_jaccard_threshold(threshold: float, overlap, union):
    """Whether overlap / union is at least the threshold, in exact arithmetic; for arrays and for columns."""
    fraction = Fraction(threshold).limit_denominator()
    return overlap * fraction.denominator >= union * fraction.numerator


def _count_overlaps(
    sets: pa.ListArray, down: np.ndarray, across: np.ndarray
) -> np.ndarray:
    """How many elements each of the sets ``down`` shares with each other set ``across``."""
    elements = sets.flatten().to_numpy()
    bounds = lengths_to_bounds(sets.value_lengths().to_numpy())
    _, column_of, holders = np.unique(elements, return_inverse=True, return_counts=True)
    shared = holders[column_of] > 1
    rows = bounds_to_row_indices(bounds)[shared]
    columns = (np.cumsum(holders > 1) - 1)[column_of[shared]]
    n_columns = int(np.sum(holders > 1))
    overlaps = np.zeros((len(down), len(across)), np.int64)
    for first in range(0, n_columns, _COLUMNS_PER_BATCH):
        holds = np.zeros(
            (len(bounds) - 1, min(_COLUMNS_PER_BATCH, n_columns - first)), np.float32
        )
        here = (columns >= first) & (columns < first + _COLUMNS_PER_BATCH)
        holds[rows[here], columns[here] - first] = 1
        overlaps += (holds[down] @ holds[across].T).astype(np.int64)
    return overlaps


def _compare_blocks(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked rows between the blocks ``down`` and ``across``, which may be the same, and their similarities."""
    lists = tile["shingles"].combine_chunks()
    blocks = tile["block"].to_numpy()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    down, across = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("down", "across")
    )
    overlaps = _count_overlaps(lists, down, across)
    unions = sizes[down, None] + sizes[across] - overlaps
    once = (blocks[down, None] < blocks[across]) | (down[:, None] < across)
    once &= _count_overlaps(tile["lower_nodes"].combine_chunks(), down, across) == 0
    ones, others = np.nonzero(
        meets_jaccard_threshold(threshold, overlaps, unions) & once
    )
    return down[ones], across[others], overlaps[ones, others] / unions[ones, others]


def tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Each linked ``set_id`` of a tile, the ``lowest`` set it is connected with, and its ``links`` to documents."""
    tile = tile.sort_by("set_id")
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    ones, others, _ = _compare_blocks(tile, threshold)
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, ones, copies[others])
    np.add.at(links, others, copies[ones])
    lowest = ids[label_components(len(ids), ones, others)]
    return pa.table(
        {
            "set_id": ids[links > 0],
            "lowest": lowest[links > 0],
            "links": links[links > 0],
        }
    )


def find_similar_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Each link of a tile: ``set_id``, the higher ``other_set_id``, and their ``similarity``."""
    ones, others, similarities = _compare_blocks(tile, threshold)
    low, high = np.sort(tile["set_id"].to_numpy()[np.array([ones, others])], axis=0)
    return pa.table({"set_id": low, "other_set_id": high, "similarity": similarities})
