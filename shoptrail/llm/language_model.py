"""Document scoring with an interpolated Kneser-Ney n-gram model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and stays distributed. Counts are aggregated by hash bucket,
from the highest n-gram order down. Each shard then receives only the states and arcs reachable from its own
texts, and scores those texts with that part of the backoff automaton.

N-grams are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm.backoff_automaton import ROOT, BackoffAutomaton, arc_keys
from shoptrail.llm.corpus import Columns, in_fold, read_corpus, select_texts
from shoptrail.llm.hashing import hash_to_bucket, mix64, rolling_hashes
from shoptrail.llm.ragged import (
    packed_counts,
    concat_ranges,
    count_true_per_row,
    unpack_ragged,
    unpack_counts,
)
from shoptrail.llm.shards import ShardedCorpus, pack_bucket_requests
from shoptrail.llm.words import WordBatch

_RESULT_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
_END_HASH = 0x5851F42D4C957F2D
_DEFAULT_DISCOUNT = 0.75

# Column indices of the per-n-gram counts. _WEIGHT is the continuation count (distinct preceding words) plus the
# occurrences that no longer n-gram extends. _SUCCESSORS counts the distinct n-grams that have it as their history,
# and _MASS is the sum of their weights. _COUNT is the raw frequency, stored for unigrams only.
_WEIGHT, _MASS, _SUCCESSORS, _COUNT = range(4)
# The last response column flags the one shard that owns the n-gram, so each distinct n-gram is counted only once.
_SPEAKER = -1


@dataclass(frozen=True)
class _NgramTotals:
    """Aggregate statistics for the distinct training n-grams of one length."""

    kinds: int
    weight: int
    once: int
    twice: int
    tokens: int

    @property
    def discount(self) -> float:
        return (
            self.once / (self.once + 2 * self.twice)
            if self.once and self.twice
            else _DEFAULT_DISCOUNT
        )


_TOTALS_FIELDS = tuple(_NgramTotals.__annotations__)


class _ShardTokens:
    """A shard flattened into one token sequence: a leading end token, then each document's words and end token.

    Every document therefore starts with a single end token as its history.
    """

    def __init__(self, shard: pa.Table):
        words = WordBatch(pc.ascii_lower(shard["text"]))
        self.hashes = np.insert(words.hashes, words.bounds, _END_HASH)
        self.bounds = words.bounds + np.arange(1, len(words.bounds) + 1)
        self.learnt = np.append(
            False, np.repeat(~shard["held_out"].to_numpy(), np.diff(self.bounds))
        )

    def gram_ends(self, length: int) -> np.ndarray:
        """Return the end position of each n-gram. No n-gram starts before the end token preceding its document."""
        if length == 1:
            return np.arange(len(self.hashes))
        return concat_ranges(
            self.bounds[:-1] + length - 2,
            np.maximum(np.diff(self.bounds) - length + 2, 0),
        )


class _ShardNgrams:
    """Index of a shard's distinct n-grams.

    ``keys`` holds their hashes, ``at`` maps each token position to the n-gram ending there, and ``place`` maps each
    n-gram to one of its end positions.
    """

    def __init__(self, tokens: _ShardTokens, length: int):
        ends = tokens.gram_ends(length)
        hashes = mix64(rolling_hashes(tokens.hashes, length)[ends - length + 1])
        self.keys, ngram_ids = np.unique(hashes, return_inverse=True)
        self.at = np.full(len(tokens.hashes), -1, np.int32)
        self.at[ends] = ngram_ids
        self.place = np.empty(len(self.keys), np.int32)
        self.place[ngram_ids] = ends

    def tally(self, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram among the given end ``positions``."""
        return np.bincount(self.at[positions], minlength=len(self.keys))


@dataclass(frozen=True)
class _NgramCounter:
    """Per-shard and per-bucket steps for counting n-grams of each length and scoring documents."""

    order: int
    buckets: int

    def _columns(self, length: int) -> int:
        return (
            _COUNT + 1
            if length == 1
            else _WEIGHT + 1 if length == self.order else _SUCCESSORS + 1
        )

    def _heard(self, length: int, responses: pa.ChunkedArray) -> np.ndarray:
        return unpack_counts(responses, self._columns(length) + 1)

    def _spoken_for(
        self, tokens: _ShardTokens, length: int, responses: pa.ChunkedArray
    ) -> np.ndarray:
        return _ShardNgrams(tokens, length).place[
            self._heard(length, responses)[:, _SPEAKER] > 0
        ]

    def _weighed(
        self, tokens: _ShardTokens, length: int, owned_ends: np.ndarray
    ) -> np.ndarray:
        """Return one end position for each unit of weight that this shard contributes to an n-gram."""
        if length == self.order:
            positions = tokens.gram_ends(length)
        else:
            positions = (tokens.bounds[:-1] + length - 2)[
                (np.diff(tokens.bounds) >= length - 1) & (length > 1)
            ]
        return np.concatenate([positions[tokens.learnt[positions]], owned_ends])

    def count(
        self, length: int, shard: pa.Table, *higher_orders: pa.ChunkedArray
    ) -> Columns:
        """Compute a shard's partial n-gram counts and pack them into per-bucket requests.

        ``higher_orders`` holds the responses for the next two n-gram lengths, up to the model order.
        """
        tokens = _ShardTokens(shard)
        ngrams = _ShardNgrams(tokens, length)
        owned_ends = [
            self._spoken_for(tokens, n, responses)
            for n, responses in enumerate(higher_orders, length + 1)
        ]
        owned_plus_one, owned_plus_two, *_ = (
            *owned_ends,
            np.empty(0, np.int64),
            np.empty(0, np.int64),
        )
        counts = np.zeros((len(ngrams.keys), self._columns(length)), np.uint32)
        counts[:, _WEIGHT] = ngrams.tally(self._weighed(tokens, length, owned_plus_one))
        if length < self.order:
            counts[:, _MASS] = ngrams.tally(
                self._weighed(tokens, length + 1, owned_plus_two) - 1
            )
            counts[:, _SUCCESSORS] = ngrams.tally(owned_plus_one - 1)
        if length == 1:
            counts[:, _COUNT] = ngrams.tally(np.flatnonzero(tokens.learnt))
        return pack_bucket_requests(
            hash_to_bucket(ngrams.keys, self.buckets), keys=ngrams.keys, counts=counts
        )

    def add_up(self, length: int, requests: pa.Table) -> Columns:
        keys, bounds = unpack_ragged(requests["keys"], np.uint64)
        counts = unpack_counts(requests["counts"], self._columns(length))
        distinct_keys, ngram_ids = np.unique(keys, return_inverse=True)
        responses = np.zeros((len(keys), self._columns(length) + 1), np.int64)
        for column, values in enumerate(counts.T):
            responses[:, column] = np.bincount(ngram_ids, values)[ngram_ids]
        owner_rows = np.empty(len(distinct_keys), np.int64)
        owner_rows[ngram_ids] = np.arange(len(keys))
        responses[owner_rows, _SPEAKER] = responses[owner_rows, _WEIGHT] > 0
        owned_weights = responses[:, _WEIGHT] * responses[:, _SPEAKER]
        sums = np.add.reduceat(counts, bounds[:-1], dtype=np.int64)
        return {
            "answer": packed_counts(responses, bounds),
            "kinds": count_true_per_row(owned_weights > 0, bounds),
            "weight": sums[:, _WEIGHT],
            "once": count_true_per_row(owned_weights == 1, bounds),
            "twice": count_true_per_row(owned_weights == 2, bounds),
            "tokens": sums[:, _COUNT] if length == 1 else np.zeros(len(sums), np.int64),
        }

    def score(
        self, totals: list[_NgramTotals], shard: pa.Table, *responses: pa.ChunkedArray
    ) -> Columns:
        """Score a shard's documents. ``totals`` and ``responses`` are ordered by n-gram length, unigrams first."""
        tokens = _ShardTokens(shard)
        ngrams = [_ShardNgrams(tokens, length) for length in range(1, self.order + 1)]
        counts = [
            self._heard(length, column) for length, column in enumerate(responses, 1)
        ]
        word_ids = ngrams[0].at
        doc_starts = tokens.bounds[:-1]
        word_counts = counts[0][:, _COUNT]
        unigram_log_probs = np.log10(
            (word_counts + 1) / (totals[0].tokens + totals[0].kinds + 1)
        )
        return {
            "n_tokens": np.diff(tokens.bounds),
            "n_known": count_true_per_row((word_counts > 0)[word_ids], tokens.bounds),
            "train_tokens": np.full(len(doc_starts), totals[0].tokens),
            "base_score": np.add.reduceat(unigram_log_probs[word_ids], doc_starts),
            "score": np.add.reduceat(
                _build_automaton(ngrams, counts, totals).traverse(word_ids), doc_starts
            ),
        }


def _build_automaton(
    ngrams: list[_ShardNgrams], counts: list[np.ndarray], totals: list[_NgramTotals]
) -> BackoffAutomaton:
    """Build a shard's backoff automaton, applying Kneser-Ney smoothing from the lowest order up."""
    word_ids = ngrams[0].at
    root_backoff = (
        totals[0].discount * totals[0].kinds / totals[0].weight
        if totals[0].weight
        else 1.0
    )
    # The empty n-gram ends at every token. It backs off to a uniform distribution over the vocabulary plus one
    # unknown word.
    lower_order_ids = np.zeros(len(word_ids), np.int32)
    probability = np.array([1 / (totals[0].kinds + 1)])
    state = np.array([ROOT])
    mass = np.array([max(totals[0].weight, 1)])
    backoff = np.array([root_backoff])
    arcs = []
    failure_arcs = [(np.zeros(1), state)]
    n_states = 1
    for level, (ngram, count) in enumerate(zip(ngrams, counts)):
        history = lower_order_ids[ngram.place - 1]
        suffix = lower_order_ids[ngram.place]
        weight = count[:, _WEIGHT]
        discounted_prob = np.maximum(weight - totals[level].discount, 0) / mass[history]
        probability = discounted_prob + backoff[history] * probability[suffix]
        sources = state[history]
        state = state[suffix]
        lower_order_ids = ngram.at
        if level + 1 < len(ngrams):
            mass = np.maximum(count[:, _MASS], 1)
            context_ids = np.flatnonzero(count[:, _SUCCESSORS])
            backoff = np.ones(len(mass))
            backoff[context_ids] = totals[level + 1].discount * (
                count[context_ids, _SUCCESSORS] / mass[context_ids]
            )
            failure_arcs.append((np.log10(backoff[context_ids]), state[context_ids]))
            state[context_ids] = n_states + np.arange(len(context_ids))
            n_states += len(context_ids)
        seen = np.flatnonzero((weight > 0) | (level == 0))
        arcs.append(
            (
                arc_keys(sources[seen], word_ids[ngram.place[seen]]),
                np.log10(probability[seen]),
                state[seen],
            )
        )
    keys, weights, targets = map(np.concatenate, zip(*arcs))
    return BackoffAutomaton(
        len(ngrams) - 1,
        pd.Index(keys),
        weights,
        targets,
        *map(np.concatenate, zip(*failure_arcs))
    )


def score_with_ngrams(
    docs: DataFrame, held_out: Column, order: int = 3, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Train an n-gram model on the documents where ``held_out`` is false or null, and score all documents.

    Each text is tokenised into ASCII-lowercased words plus an end token. Each input row produces one row with
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities: ``base_score`` under an add-one smoothed unigram model, and ``score`` under the n-gram model.

    A null or empty text is a single end token. Texts are never truncated. Duplicate rows and rows with a null id are
    included. All scores are 0 if there are no training rows. Other columns are ignored, and an empty input returns
    an empty result.
    """
    corpus = ShardedCorpus(
        select_texts(docs, held_out.eqNullSafe(True).alias("held_out")), shard_bytes
    )
    counter = _NgramCounter(order, corpus.count)
    responses, totals = [], []
    for length in range(order, 0, -1):
        map_fn = partial(counter.count, length)
        reduce_fn = partial(counter.add_up, length)
        responses.insert(
            0,
            corpus.consult(
                map_fn,
                ["keys", "counts"],
                reduce_fn,
                responses[:2],
                _TOTALS_FIELDS,
                by_shard=True,
            ),
        )
        totals.insert(
            0,
            _NgramTotals(
                *(
                    total or 0
                    for total in responses[0].agg(*map(F.sum, _TOTALS_FIELDS)).first()
                )
            ),
        )
    return corpus.per_document(
        partial(counter.score, totals), _RESULT_SCHEMA, responses
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of the corpus's seven folds."""
    scores = score_with_ngrams(read_corpus(spark, data_dir), in_fold(7, 2))
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
