"""Exact substring deduplication: remove byte strings that occur in an earlier document, using per-shard suffix arrays.

Every fixed-length window of bytes has a *minimizer*: its half-length substring with the lowest hash. Equal windows
have the same minimizer regardless of position, so it serves for both filtering and partitioning without losing matches.

1. Text whose minimizers occur in no other document cannot match, so it is filtered out before sorting.
2. Each shard builds the suffix array and longest common prefix (LCP) array of its remaining text. This resolves all
   matches within the shard and yields its distinct windows in sorted order.
3. These sorted runs are partitioned by minimizer, so adjacent windows are shuffled as one short passage rather than
   individually. Each bucket merges the runs from all shards by binary search on the windows' raw bytes.

A minimizer that occurs in many different contexts, such as that of a common line, would skew its bucket. Its windows
are partitioned by a hash of all their bytes instead, which also co-locates equal windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from shoptrail.llm.corpus import Columns, read_corpus, select_texts
from shoptrail.llm.hashing import (
    hash_to_bucket,
    mix64,
    rolling_hashes,
    to_bucketed_keys,
    span_hashes,
)
from shoptrail.llm.ragged import (
    lengths_to_bounds,
    window_coverage_mask,
    bounds_to_row_indices,
    packed,
    concat_ranges,
    count_true_per_row,
    positions_to_rows,
    run_bounds,
    run_start_mask,
    to_span_lists,
    true_spans,
    unpack_ragged,
    unpack_counts,
)
from shoptrail.llm.shards import ShardedCorpus, pack_bucket_requests, doc_sort_keys
from shoptrail.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array

_RESULT_SCHEMA = "kept binary, n_bytes bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
_RUN_FIELDS = ("text", "passages", "sorted", "settled")
_MERGES_PER_SHARD = 4
_LONGEST_RUN = 1 << 15
_CACHED_BYTES = 1 << 15
# At one variant per this many shard bytes, a minimizer fills up to a tenth of its bucket.
_SHARD_BYTES_PER_VARIANT = 1 << 10
_UNSHARED, _SHARED, _CROWDED = range(3)

# ``count`` consecutive windows of one document, beginning at shard offset ``start``.
_PASSAGE_DTYPE = np.dtype([("doc", np.int64), ("start", np.int32), ("count", np.int32)])
# ``count`` consecutive windows, removed if those at offset ``like`` are, or always if ``like`` is ``_CONFIRMED_MATCH``.
_MATCH_DTYPE = np.dtype([("start", np.int32), ("count", np.int32), ("like", np.int32)])
_CONFIRMED_MATCH = -1


def _build_matches(
    starts: np.ndarray, bounds: np.ndarray, source_starts: np.ndarray | None = None
) -> np.ndarray:
    """Build one match record for each run of consecutive ``starts`` delimited by ``bounds``."""
    matches = np.empty(len(bounds) - 1, _MATCH_DTYPE)
    matches["start"], matches["count"] = starts[bounds[:-1]], np.diff(bounds)
    matches["like"] = (
        _CONFIRMED_MATCH if source_starts is None else source_starts[bounds[:-1]]
    )
    return matches


def _consecutive_run_bounds(
    positions: np.ndarray, *group_keys: np.ndarray
) -> np.ndarray:
    """Return the bounds of the runs in which ``positions`` increase by one and ``group_keys`` are constant."""
    return run_bounds(positions - np.arange(len(positions)), *group_keys)


def _hash_partition_matches(matches: np.ndarray, n_runs: int) -> pa.Array:
    """Hash-partition matches across runs. A fixed run, such as the first, would hit the same bucket from every shard."""
    run_ids = hash_to_bucket(mix64(matches["start"].astype(np.uint64)), n_runs).astype(
        np.int64
    )
    return packed(
        matches[np.argsort(run_ids, kind="stable")],
        lengths_to_bounds(np.bincount(run_ids, minlength=n_runs)),
    )


@dataclass(frozen=True)
class _Matcher:
    """The per-shard and per-bucket steps of substring deduplication."""

    length: int
    buckets: int

    @property
    def gram(self) -> int:
        return (self.length + 1) // 2

    def _minimizer_places(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of the minimizer for the window at each position."""
        positions = np.zeros(len(data), np.uint32)
        grams_per_window = self.length - self.gram + 1
        for offset in range(0, len(data) - self.length + 1, _CACHED_BYTES):
            hashes = rolling_hashes(
                data[offset : offset + _CACHED_BYTES + self.length - 1].astype(
                    np.uint32
                ),
                self.gram,
            )
            minima = hashes.astype(np.uint64) << 32 | np.arange(
                offset, offset + len(hashes), dtype=np.uint64
            )
            width = 1
            while width < grams_per_window:
                step = min(width, grams_per_window - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width += step
            positions[offset : offset + len(minima)] = minima
        return positions

    def _passages(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and minimizer key of each run of a document's windows sharing a minimizer."""
        positions = self._minimizer_places(data)
        start_limits = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        edges = np.append(run_start_mask(positions), True)
        edges[bounds] = edges[start_limits] = True
        edges = np.flatnonzero(edges)
        fits_in_doc = edges[:-1] < start_limits[positions_to_rows(edges[:-1], bounds)]
        starts = edges[:-1][fits_in_doc]
        counts = np.diff(edges)[fits_in_doc]
        minimizers = positions[starts].astype(np.int64)
        return (
            starts,
            counts,
            to_bucketed_keys(
                span_hashes(data, minimizers, minimizers + self.gram), self.buckets
            ),
        )

    def _end_hashes(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray | int = 1
    ) -> np.ndarray:
        """Hash both ends of each passage. The ends cover everything outside its minimizer, and all of a single window."""
        ends = starts + counts + self.length - 1
        return mix64(span_hashes(data, starts, starts + self.gram)) ^ span_hashes(
            data, ends - self.gram, ends
        )

    def screen(self, shard: pa.Table) -> Columns:
        """Emit each minimizer's document count (capped at 2) and its number of distinct passages beyond the first."""
        data, bounds = unpack_ragged(shard["text"], np.uint8)
        starts, counts, keys = self._passages(data, bounds)
        keys, key_ids, occurrences = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        rows = positions_to_rows(starts, bounds)
        sample_rows = np.empty(len(keys), np.int64)
        doc_counts = np.ones(len(keys), np.uint8)
        sample_rows[key_ids] = rows
        doc_counts[key_ids[rows != sample_rows[key_ids]]] = 2

        repeated_idx = np.flatnonzero((occurrences > 1)[key_ids])
        context_hashes = self._end_hashes(
            data, starts[repeated_idx], counts[repeated_idx]
        )
        distinct_idx = repeated_idx[np.unique(context_hashes, return_index=True)[1]]
        variants = np.maximum(
            np.bincount(key_ids[distinct_idx], minlength=len(keys)) - 1, 0
        )
        return pack_bucket_requests(
            keys >> 32,
            keys=keys.astype(np.uint32),
            holders=doc_counts,
            variants=variants[:, None],
        )

    def _sort(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of the windows at ``starts`` and the bounds of each group of equal windows in it."""
        is_covered = window_coverage_mask(starts, self.length, len(data))
        text = data[is_covered]
        window_ids = np.full(len(text), -1, np.int32)
        window_ids[np.cumsum(is_covered, dtype=np.int32)[starts] - 1] = np.arange(
            len(starts)
        )
        suffixes = build_suffix_array(text, self.length)
        group_ids = np.cumsum(
            build_lcp_array(text, suffixes, self.length) < self.length
        )
        order = window_ids[suffixes]
        return order[order >= 0], run_bounds(group_ids[order >= 0])

    def sort(self, shard: pa.Table, responses: pa.ChunkedArray) -> Columns:
        data, bounds = unpack_ragged(shard["text"], np.uint8)
        starts, counts, keys = self._passages(data, bounds)
        statuses = unpack_ragged(responses, np.uint8)[0][
            np.unique(keys, return_inverse=True)[1]
        ]
        is_candidate = statuses != _UNSHARED
        starts = starts[is_candidate]
        counts = counts[is_candidate]
        keys = keys[is_candidate]
        doc_ids = np.repeat(
            doc_sort_keys(shard)[positions_to_rows(starts, bounds)], counts
        )
        n_merge_buckets = self.buckets * _MERGES_PER_SHARD
        buckets = np.repeat(
            hash_to_bucket(mix64(keys), n_merge_buckets).astype(np.int64), counts
        )
        starts = concat_ranges(starts, counts)
        is_skewed = np.repeat(statuses[is_candidate] == _CROWDED, counts)
        buckets[is_skewed] = hash_to_bucket(
            self._end_hashes(data, starts[is_skewed]), n_merge_buckets
        )

        order, group_bounds = self._sort(data, starts)
        first_occurrences = np.minimum.reduceat(order, group_bounds[:-1])
        first_idx = np.empty_like(order)
        first_idx[order] = np.repeat(first_occurrences, np.diff(group_bounds))
        # Copies in later documents are always removed; repeats in the same document only if the first occurrence is.
        is_duplicate = doc_ids > doc_ids[first_idx]
        repeats = np.flatnonzero(~is_duplicate & (first_idx != np.arange(len(order))))
        source_starts = starts[first_idx[repeats]]
        confirmed = _build_matches(
            starts[is_duplicate], _consecutive_run_bounds(starts[is_duplicate])
        )
        dependent = _build_matches(
            starts[repeats],
            _consecutive_run_bounds(starts[repeats], starts[repeats] - source_starts),
            source_starts,
        )

        ranks = np.full(len(starts), -1)
        ranks[first_occurrences] = np.arange(len(first_occurrences))
        is_first = ranks >= 0
        runs = self._runs(
            data,
            starts[is_first],
            doc_ids[is_first],
            buckets[is_first],
            ranks[is_first],
        )
        # Matches resolved within the shard are attached to its runs and passed back in the responses.
        return runs | {
            "settled": _hash_partition_matches(
                np.concatenate([confirmed, dependent]), len(runs["bucket"])
            )
        }

    def _runs(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        doc_ids: np.ndarray,
        buckets: np.ndarray,
        ranks: np.ndarray,
    ) -> Columns:
        """Pack distinct windows into runs by bucket. Each run holds its passages, their text and the sort order."""
        passage_bounds = _consecutive_run_bounds(
            starts, doc_ids, buckets, starts // _LONGEST_RUN
        )
        bucket_order = np.argsort(buckets[passage_bounds[:-1]], kind="stable")
        first_windows = passage_bounds[bucket_order]
        counts = np.diff(passage_bounds)[bucket_order]
        passages = np.empty(len(first_windows), _PASSAGE_DTYPE)
        passages["doc"], passages["start"], passages["count"] = (
            doc_ids[first_windows],
            starts[first_windows],
            counts,
        )

        run_passage_bounds = run_bounds(
            buckets[first_windows], lengths_to_bounds(counts)[:-1] // _LONGEST_RUN
        )
        run_window_bounds = lengths_to_bounds(counts)[run_passage_bounds]
        run_ids = bounds_to_row_indices(run_window_bounds).astype(np.int64)
        local_order = (
            np.argsort(run_ids << 32 | ranks[concat_ranges(first_windows, counts)])
            - run_window_bounds[run_ids]
        )
        sizes = counts + self.length - 1
        return {
            "bucket": buckets[first_windows[run_passage_bounds[:-1]]],
            "text": packed(
                data[concat_ranges(starts[first_windows], sizes)],
                lengths_to_bounds(sizes)[run_passage_bounds],
            ),
            "passages": packed(passages, run_passage_bounds),
            "sorted": packed(local_order.astype(np.uint16), run_window_bounds),
        }

    def _equals(
        self,
        text: np.ndarray,
        counts: np.ndarray,
        order: np.ndarray,
        run_ids: np.ndarray,
    ) -> np.ndarray:
        """Assign each window a group id shared by equal windows. Passages are deduplicated before merging."""
        bounds = lengths_to_bounds(counts + self.length - 1)
        passage_codes = pc.dictionary_encode(packed(text, bounds)).indices.to_numpy()
        canonical_idx = concat_ranges(
            lengths_to_bounds(counts)[
                np.unique(passage_codes, return_index=True)[1][passage_codes]
            ],
            counts,
        )
        is_canonical = canonical_idx[order] == order
        canonical_order = order[is_canonical]
        group_ids = np.empty_like(order)
        windows = sliding_window_view(text, self.length)[
            concat_ranges(bounds[:-1], counts)[canonical_order]
        ]
        group_ids[canonical_order] = merge_runs(windows, run_ids[is_canonical])
        return group_ids[canonical_idx]

    def merge(self, runs: pa.Table) -> Columns:
        text = unpack_ragged(runs["text"], np.uint8)[0]
        passages = unpack_ragged(runs["passages"], _PASSAGE_DTYPE)[0]
        local_order, run_window_bounds = unpack_ragged(runs["sorted"], np.uint16)
        counts = passages["count"]
        run_ids = bounds_to_row_indices(run_window_bounds)
        group_ids = self._equals(
            text, counts, local_order + run_window_bounds[run_ids], run_ids
        )

        doc_ids = np.repeat(passages["doc"], counts)
        min_doc_ids = np.full_like(doc_ids, doc_ids.max())
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        duplicate_idx = np.flatnonzero(doc_ids > min_doc_ids[group_ids])
        starts = concat_ranges(passages["start"], counts)[duplicate_idx]
        match_bounds = _consecutive_run_bounds(starts, run_ids[duplicate_idx])
        matches = packed(
            _build_matches(starts, match_bounds),
            np.searchsorted(duplicate_idx[match_bounds[:-1]], run_window_bounds),
        )
        return {
            "answer": pc.binary_join_element_wise(
                matches, runs["settled"].cast(pa.binary()), b""
            )
        }

    def cut(self, shard: pa.Table, responses: pa.ChunkedArray) -> Columns:
        data, bounds = unpack_ragged(shard["text"], np.uint8)
        matches, _ = unpack_ragged(responses, _MATCH_DTYPE)
        confirmed = matches[matches["like"] == _CONFIRMED_MATCH]
        dependent = matches[matches["like"] != _CONFIRMED_MATCH]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[concat_ranges(confirmed["start"], confirmed["count"])] = True
        is_duplicate[concat_ranges(dependent["start"], dependent["count"])] = (
            is_duplicate[concat_ranges(dependent["like"], dependent["count"])]
        )
        removed = window_coverage_mask(
            np.flatnonzero(is_duplicate), self.length, len(data)
        )
        n_removed = count_true_per_row(removed, bounds)
        return {
            "kept": packed(data[~removed], bounds - lengths_to_bounds(n_removed)),
            "n_bytes": np.diff(bounds),
            "n_removed": n_removed,
            "removed": to_span_lists(*true_spans(removed, bounds), bounds),
        }


def _find_shared_minimizers(most_variants: int, questions: pa.Table) -> Columns:
    """Flag minimizers that occur in multiple documents, marking those above ``most_variants`` as ``_CROWDED``."""
    keys, bounds = unpack_ragged(questions["keys"], np.uint32)
    key_ids = np.unique(keys, return_inverse=True)[1]
    doc_counts = np.bincount(key_ids, unpack_ragged(questions["holders"], np.uint8)[0])
    variants = np.bincount(key_ids, unpack_counts(questions["variants"], 1)[:, 0])
    statuses = np.select(
        [doc_counts < 2, variants <= most_variants], [_UNSHARED, _SHARED], _CROWDED
    ).astype(np.uint8)
    return {"answer": packed(statuses[key_ids], bounds)}


def remove_shared_bytes(
    docs: DataFrame,
    length: int = 50,
    passthrough_cols: Sequence[str] = (),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that also occurs in a document with a smaller id.

    Windows are compared on the input's UTF-8 bytes and never span documents; repeats within a document don't count.
    Returns one row per input row, with ``doc_id``, the ``passthrough_cols``, the ``kept`` bytes (removal may split a
    character), ``n_bytes``, ``n_removed``, and the maximal ``removed`` spans, as byte offsets with exclusive ends.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Documents are never split, whatever
    their size. Null ids sort last. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Other columns are ignored, and empty input gives an empty result.
    """
    corpus = ShardedCorpus(select_texts(docs, *passthrough_cols), shard_bytes)
    matcher = _Matcher(length, corpus.count)
    find_shared = partial(
        _find_shared_minimizers, shard_bytes // _SHARD_BYTES_PER_VARIANT
    )
    statuses_df = corpus.consult(
        matcher.screen, ["keys", "holders", "variants"], find_shared
    )
    matches_df = corpus.consult(matcher.sort, _RUN_FIELDS, matcher.merge, [statuses_df])
    return corpus.per_document(matcher.cut, _RESULT_SCHEMA, [matches_df])


def shared_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report per-document counts and a digest of the kept bytes."""
    return remove_shared_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )
