"""Near-duplicate candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a few MinHash values. The sorted labels form an implicit prefix trie, in which the sets
under a node are adjacent and share a prefix. Starting from a set's leaf, the prefix is shortened one value at a time
until a pair at the similarity threshold collides in at least one tree with the target probability. In sparse regions
the prefix is shortened further, which improves recall for few extra candidates; in dense regions it is not.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, substring

from shoptrail.llm.hashing import mix64, span_hashes
from shoptrail.llm.ragged import unpack_ragged

DEPTH = 8

_VALUE_BYTES = 2
# Shorter prefixes would collide by chance in a large corpus.
_SHORTEST_EXTRA_PREFIX = 3
_SPARSE_NODE = 8


@dataclass(frozen=True)
class LshForest:
    threshold: float
    target_recall: float
    trees: int

    def __post_init__(self):
        if not 0 < self.trees <= 256 or self.recall(1) < self.target_recall:
            raise ValueError(
                "The forest needs 1 to 256 trees, and enough of them to reach the target recall."
            )

    def recall(self, prefix_len: int) -> float:
        """Return the probability that two sets at the threshold share a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    def signatures(self, elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a label per tree for each set of 64-bit elements: the tree index plus 16 bits per MinHash value."""
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        halves = elements.view(np.uint32).reshape(-1, 2).T.copy()
        multipliers = (
            mix64(np.arange(self.trees * DEPTH, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.zeros((len(bounds) - 1, len(multipliers)), np.uint64)
        for column, multiplier in enumerate(multipliers):
            minhashes[non_empty, column] = np.minimum.reduceat(
                halves[column % 2] * multiplier, starts
            )
        hash_bytes = (
            mix64(minhashes)
            .astype(np.uint16)
            .view(np.uint8)
            .reshape(len(minhashes), self.trees, -1)
        )
        return np.insert(hash_bytes, 0, np.arange(self.trees), axis=2)

    def _ascend(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Assign each entry of a sorted batch to its final trie node, dropping known singletons."""
        data, bounds = unpack_ragged(entries["label"], np.uint8)
        labels = data.reshape(len(entries), -1)
        match_lens = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        ) // _VALUE_BYTES
        final_lens = np.empty(len(labels), np.int64)
        final_sizes = np.empty(len(labels))
        for prefix_len in range(DEPTH, 0, -1):
            run_lens = np.diff(
                np.flatnonzero(
                    np.concatenate([[True], match_lens < prefix_len, [True]])
                )
            )
            node_sizes = np.repeat(run_lens, run_lens).astype(np.float64)
            # The first and last nodes may continue in another batch or task, so their sizes are unknown.
            node_sizes[: run_lens[0]] = node_sizes[-run_lens[-1] :] = np.inf
            is_required = (
                prefix_len == DEPTH or self.recall(prefix_len + 1) < self.target_recall
            )
            should_ascend = is_required | (node_sizes <= _SPARSE_NODE) & (
                prefix_len >= _SHORTEST_EXTRA_PREFIX
            )
            final_lens[should_ascend], final_sizes[should_ascend] = (
                prefix_len,
                node_sizes[should_ascend],
            )
        nodes = span_hashes(
            data, bounds[:-1], bounds[:-1] + 1 + final_lens * _VALUE_BYTES
        )
        return pa.record_batch(
            {"node": nodes.view(np.int64), "set_id": entries["set_id"]}
        ).filter(final_sizes > 1)

    def nodes(self, sets: DataFrame) -> DataFrame:
        """Map (``set_id``, ``signature``) rows to (``node``, ``set_id``) rows; sets that share a node are candidates.

        The sort range-partitions the entries, so a dense node is spread across tasks instead of causing skew.
        """
        label_size = 1 + DEPTH * _VALUE_BYTES
        labels = array(
            *(
                substring("signature", tree * label_size + 1, label_size)
                for tree in range(self.trees)
            )
        )
        sorted_entries = sets.select(explode(labels).alias("label"), "set_id").orderBy(
            "label", "set_id"
        )
        return sorted_entries.mapInArrow(
            lambda batches: map(self._ascend, batches), "node bigint, set_id bigint"
        )
