"""Encode texts as SentencePiece ids using Unigram Viterbi search (Kudo, 2018), and decode ids back to text.

Texts aren't normalised, so the round trip is lossless. This includes a literal U+2581, which is encoded with byte
fallback because that character represents a space within a piece.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8, size

from shoptrail.llm.corpus import (
    map_column,
    read_corpus,
    select_texts,
    get_tokenizer_path,
)
from shoptrail.llm.double_array import DoubleArrayTrie
from shoptrail.llm.ragged import to_list_array, packed, run_bounds, unpack_ragged
from shoptrail.llm.words import SPACE, encode_by_word

SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ ".encode()
_FALLBACK_PENALTY = 10.0
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with log scores and a fallback piece for every byte."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    unknown_id: int
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load the pieces and their scores from a model file, regardless of its training algorithm."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        surfaces, piece_ids, byte_ids = [], {}, {}
        for piece_id, piece in enumerate(
            map(processor.id_to_piece, range(processor.get_piece_size()))
        ):
            if processor.is_byte(piece_id):
                surface = bytes([int(piece.strip("<>"), 16)])
                byte_ids[surface[0]] = piece_id
            elif processor.is_unknown(piece_id):
                surface = _UNKNOWN_SURFACE
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surface = b""
            else:
                surface = piece.replace(SPACE_MARKER, " ").encode()
                piece_ids[surface] = piece_id
            surfaces.append(surface)
        if len(byte_ids) < 256:
            raise ValueError(f"{path} has no byte pieces to fall back on.")
        return cls(
            trie=DoubleArrayTrie.of(piece_ids),
            scores=np.array(
                [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
            ),
            byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
            surfaces=pa.array(surfaces),
            unknown_id=processor.unk_id(),
            splits_at_spaces=not any(
                re.search(b"[^ ] ", piece_bytes) for piece_bytes in piece_ids
            ),
        )

    def _lattice(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each matching piece's start, end, id and score. Fallback penalises only a character's first byte."""
        starts, ends, ids = self.trie.matches(data, bounds)
        needs_fallback = np.ones(len(data), bool)
        needs_fallback[starts[ends - starts == 1]] = False
        fallback_starts = np.flatnonzero(needs_fallback).astype(np.int32)
        penalties = np.where(
            data[fallback_starts] >> 6 == 0b10, 0, self.scores.min() - _FALLBACK_PENALTY
        )
        fallback_edges = (
            fallback_starts,
            fallback_starts + 1,
            self.byte_ids[data[fallback_starts]],
            penalties,
        )
        return tuple(
            map(
                np.concatenate,
                zip((starts, ends, ids, self.scores[ids]), fallback_edges),
            )
        )

    def _viterbi(self, words: pa.Array) -> pa.ListArray:
        """Return the highest-scoring segmentation of each word, breaking ties by the longest trailing pieces.

        The lattice splits into independent segments wherever no piece spans a position, and the search is
        vectorised across all segments.
        """
        data, bounds = unpack_ragged(words, np.uint8)
        starts, ends, ids, scores = self._lattice(data, bounds)
        n_nodes = len(data) + 1
        is_boundary = (
            np.cumsum(
                np.bincount(starts + 1, minlength=n_nodes)
                - np.bincount(ends, minlength=n_nodes)
            )
            == 0
        )
        depths = (
            starts - np.maximum.accumulate(np.arange(n_nodes) * is_boundary)[starts]
        )
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        level_bounds = run_bounds(depths[order]).tolist()

        best_scores = np.full(n_nodes, -np.inf)
        backpointers = np.zeros(n_nodes, np.int64)
        for level_start, level_end in zip(level_bounds, level_bounds[1:]):
            edges = order[level_start:level_end]
            path_scores = (
                scores[edges] + best_scores[starts[edges]]
                if level_start
                else scores[edges]
            )
            targets = ends[edges]
            is_better = path_scores > best_scores[targets]
            best_scores[targets[is_better]], backpointers[targets[is_better]] = (
                path_scores[is_better],
                edges[is_better],
            )

        on_path = np.zeros(n_nodes, bool)
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            on_path[positions] = True
            positions = starts[backpointers[positions]]
            positions = positions[~is_boundary[positions]]
        piece_ends = np.flatnonzero(on_path)
        return to_list_array(
            ids[backpointers[piece_ends]],
            np.searchsorted(piece_ends, bounds, side="right"),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.binary())
        prefixed_texts = pc.if_else(
            pc.equal(texts, b""), b"", pc.binary_join_element_wise(b"", texts, b" ")
        )
        data, bounds = unpack_ragged(prefixed_texts, np.uint8)
        split_mask = (
            (data == SPACE) & (np.roll(data, 1) != SPACE) & self.splits_at_spaces
        )
        return encode_by_word(data, bounds, split_mask, self._viterbi)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_bounds = unpack_ragged(self.surfaces.take(ids), np.uint8)
        offsets = id_lists.offsets.to_numpy()
        texts = packed(data, piece_bounds[offsets - offsets[0]])
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, carry: Sequence[str] = (), verify: bool = False
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and the piece ``ids`` for each input row.

    With ``verify``, the ids are decoded in the same pass, and ``restored`` indicates whether that reproduces the text.

    A space is prepended so that the first word is tokenised like any other. Null or empty text produces no ids, and
    texts are never truncated. Rows with a null or duplicate id are encoded normally. Other columns are ignored, and
    empty input produces an empty result.
    """

    def encode_batch(texts):
        ids = model.encode(texts)
        return {"ids": ids} | (
            {"restored": pc.equal(model.decode(ids), texts.cast(pa.binary()))}
            if verify
            else {}
        )

    output_schema = "ids array<int>, restored boolean" if verify else "ids array<int>"
    return map_column(
        select_texts(docs, *carry), "text", encode_batch, output_schema, _BATCH_BYTES
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into ``text``, stripping one leading space and replacing any existing ``text`` column.

    A null list decodes to an empty string. Control ids produce no output, null and out-of-vocabulary ids decode to
    the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    ids_df = encoded.drop("text").withColumn(
        "ids", coalesce("ids", array()).cast("array<int>")
    )
    output_schema = "ids array<int>, text binary"
    decoded = map_column(
        ids_df,
        "ids",
        lambda batch: {"ids": batch, "text": model.decode(batch)},
        output_schema,
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as piece ids and report whether decoding them restores the original text."""
    model = PieceModel.load(get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    encoded = encode_pieces(read_corpus(spark, data_dir), model, verify=True)
    return encoded.withColumn("n_ids", size("ids").cast("bigint"))
