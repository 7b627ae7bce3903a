"""Deduplicate passages across a corpus using fixed-block anchors, keeping the first occurrence.

Every window of ``w`` words contains a whole block of ``(w + 1) // 2`` words that starts at a multiple of that
length in its document. It is therefore enough to index these non-overlapping blocks and probe the index with the
rolling block at every word: each occurrence of a duplicate window is guaranteed to contain a hit.

Extending every hit against every other occurrence of its block would be quadratic for a common passage. Instead,
each hit is extended to every full window around it, the windows are grouped by 128-bit fingerprint, and all but the
first in each group are marked as duplicates. Overlapping duplicate windows are merged into maximal spans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, sha2, trim

from shoptrail.llm.corpus import Columns, read_corpus, select_texts
from shoptrail.llm.hashing import (
    hash_to_bucket,
    mix64,
    rolling_hashes,
    to_bucketed_keys,
)
from shoptrail.llm.ragged import (
    window_coverage_mask,
    packed,
    concat_ranges,
    count_true_per_row,
    positions_to_rows,
    run_start_mask,
    to_span_lists,
    true_spans,
    unpack_ragged,
    window_starts,
)
from shoptrail.llm.shards import ShardedCorpus, pack_bucket_requests, doc_sort_keys
from shoptrail.llm.words import WordBatch

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
_INDEXED, _REPEATED = 1, 2


@dataclass(frozen=True)
class _AnchorMatcher:
    """Per-shard deduplication steps. Later steps recompute the shard's keys, which is cheaper than storing them."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _probes(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rolling block starts, the shard's distinct block keys, and each block's index into those keys."""
        starts = window_starts(words.bounds, self.block)
        keys = to_bucketed_keys(
            mix64(rolling_hashes(words.hashes, self.block)[starts]), self.buckets
        )
        return starts, *np.unique(keys, return_inverse=True)

    def _extensions(
        self, words: WordBatch, hits: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and fingerprint halves of each window around a hit, sorted by fingerprint, then start."""
        probe_starts, _, key_indices = self._probes(words)
        hit_starts = probe_starts[unpack_ragged(hits, bool)[0][key_indices]]
        starts = window_starts(words.bounds, self.window)
        starts = starts[
            window_coverage_mask(hit_starts, self.block, len(words))[
                starts + self.block - 1
            ]
        ]
        high = mix64(rolling_hashes(words.hashes, self.window)[starts])
        low = rolling_hashes(mix64(words.hashes), self.window)[starts]
        order = np.lexsort((low, high))
        return starts[order], high[order], low[order]

    def probe(self, shard: pa.Table) -> Columns:
        words = WordBatch(shard["text"])
        starts, keys, key_indices = self._probes(words)
        offsets_in_doc = starts - np.repeat(
            words.bounds[:-1], np.diff(np.searchsorted(starts, words.bounds))
        )
        flags = np.where(np.bincount(key_indices) > 1, _REPEATED, 0).astype(np.uint8)
        flags[key_indices[offsets_in_doc % self.block == 0]] |= _INDEXED
        return pack_bucket_requests(
            keys >> 32, keys=keys.astype(np.uint32), marks=flags
        )

    def extend(self, shard: pa.Table, hits: pa.ChunkedArray) -> Columns:
        words = WordBatch(shard["text"])
        starts, high, low = self._extensions(words, hits)
        is_first = run_start_mask(high, low)
        doc_keys = doc_sort_keys(shard)[
            positions_to_rows(starts[is_first], words.bounds)
        ]
        return pack_bucket_requests(
            hash_to_bucket(high[is_first], self.buckets),
            high=high[is_first],
            low=low[is_first],
            docs=doc_keys,
        )

    def cut(
        self,
        shard: pa.Table,
        hits: pa.ChunkedArray,
        cross_shard_duplicates: pa.ChunkedArray,
    ) -> Columns:
        words = WordBatch(shard["text"])
        starts, high, low = self._extensions(words, hits)
        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[run_start_mask(high, low)] = unpack_ragged(
            cross_shard_duplicates, bool
        )[0]
        is_removed = window_coverage_mask(starts[is_duplicate], self.window, len(words))
        spans = true_spans(is_removed, words.bounds)
        return {
            "text": _remove_word_spans(words, *spans),
            "n_words": np.diff(words.bounds),
            "n_removed": count_true_per_row(is_removed, words.bounds),
            "removed": to_span_lists(*spans, words.bounds),
        }


def _find_hits(questions: pa.Table) -> Columns:
    """Flag the keys that match an indexed block in any shard and occur at least twice."""
    keys, bounds = unpack_ragged(questions["keys"], np.uint32)
    flags, _ = unpack_ragged(questions["marks"], np.uint8)
    _, key_indices, shard_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_indexed = np.zeros(len(shard_counts), bool)
    is_repeated = shard_counts > 1
    is_indexed[key_indices[flags & _INDEXED > 0]] = True
    is_repeated[key_indices[flags & _REPEATED > 0]] = True
    return {"answer": packed((is_indexed & is_repeated)[key_indices], bounds)}


def _find_repeats(questions: pa.Table) -> Columns:
    """Flag every occurrence of a window as a duplicate, except the one in the earliest document."""
    high, bounds = unpack_ragged(questions["high"], np.uint64)
    low = unpack_ragged(questions["low"], np.uint64)[0]
    doc_keys = unpack_ragged(questions["docs"], np.int64)[0]
    order = np.lexsort((doc_keys, low, high))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~run_start_mask(high[order], low[order])
    return {"answer": packed(is_duplicate, bounds)}


def _remove_word_spans(
    words: WordBatch, span_starts: np.ndarray, span_ends: np.ndarray
) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from the texts."""
    line_feeds = words.text_bounds[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        line_feeds[positions_to_rows(span_starts, words.bounds)],
    )
    is_removed = np.zeros(len(words.data), bool)
    is_removed[line_feeds] = is_removed[
        concat_ranges(words.starts[span_starts], byte_ends - words.starts[span_starts])
    ] = True
    bounds = words.text_bounds - np.searchsorted(
        np.flatnonzero(is_removed), words.text_bounds
    )
    return packed(words.data[~is_removed], bounds, pa.string())


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    carry: Sequence[str] = (),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts at an earlier position in the corpus.

    Positions are ordered by ``doc_id``, then by offset in the document. Windows are matched against the original
    input. Each input row produces one row of ``doc_id``, the ``carry`` columns, the remaining ``text`` (whitespace
    preserved), ``n_words``, ``n_removed``, and the maximal ``removed`` spans as word offsets with exclusive ends.

    Null text is treated as empty, and texts shorter than a window are unchanged. Texts are never truncated. Null ids
    sort last. Rows with the same id are ordered by a hash of their values, so one copy of a duplicate row keeps its
    words. Other columns are ignored, and empty input produces an empty result.
    """
    corpus = ShardedCorpus(select_texts(docs, *carry), shard_bytes)
    matcher = _AnchorMatcher(window, corpus.count)
    hits = corpus.consult(matcher.probe, ["keys", "marks"], _find_hits)
    duplicates = corpus.consult(
        matcher.extend, ["high", "low", "docs"], _find_repeats, [hits]
    )
    return corpus.per_document(matcher.cut, _RESULT_SCHEMA, [hits, duplicates])


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words, and report each document's word counts and remaining-text digest."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )
