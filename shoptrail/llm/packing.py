"""Best-fit decreasing packing of tokenised documents into training sequences (Ding et al., 2024).

A document longer than a sequence is first split into full-length chunks, each of which fills a sequence. The
remainder of a document is never split further. Remainders are hash-partitioned into batches, so every batch has
a similar length distribution, and each batch is packed independently.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructType

from shoptrail.llm.byte_pairs import ID_TYPE, encode_texts, load_encoders
from shoptrail.llm.corpus import (
    Columns,
    map_column,
    read_corpus,
    select_texts,
    get_tokenizer_path,
)
from shoptrail.llm.dealing import ROW_HASH, with_row_hash
from shoptrail.llm.ragged import (
    lengths_to_bounds,
    to_list_array,
    bounds_to_row_indices,
    packed,
    unpack_ragged,
)
from shoptrail.workspace import materialize

_BATCH_BYTES = 12 << 20


def _windows(tokens: pa.ListArray, capacity: int, eos_id: int) -> Columns:
    ends = tokens.offsets.to_numpy()[1:]
    ids = np.insert(tokens.values.to_numpy(), ends, eos_id)
    doc_tokens = np.diff(ends, prepend=0) + 1
    chunk_bounds = lengths_to_bounds(-(-doc_tokens // capacity))
    doc_indices = bounds_to_row_indices(chunk_bounds)
    starts = (
        lengths_to_bounds(doc_tokens)[doc_indices]
        + (np.arange(chunk_bounds[-1]) - chunk_bounds[doc_indices]) * capacity
    )
    return {
        "doc_tokens": doc_tokens,
        "windows": to_list_array(
            packed(ids, np.append(starts, len(ids))), chunk_bounds
        ),
    }


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenise each row, append ``eos_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    encoded as little-endian uint32. A null or empty text yields only the EOS token. Texts are never truncated.
    Duplicate rows and rows with a null id each produce their own chunks. Other columns are ignored, and an empty
    input returns an empty result.
    """
    encoders = docs.sparkSession.sparkContext.broadcast(load_encoders(tokenizer_path))

    def tokenize_batch(texts):
        return _windows(encode_texts(*encoders.value, texts), capacity, eos_id)

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    tokenized = map_column(
        texts,
        "text",
        tokenize_batch,
        "doc_tokens bigint, windows array<binary>",
        _BATCH_BYTES,
    )
    return tokenized.select(
        "doc_id", "doc_tokens", posexplode("windows").alias("number", "ids")
    ).select(
        "doc_id",
        (col("number").cast("bigint") * capacity).alias("start"),
        expr(f"octet_length(ids) div {ID_TYPE.itemsize}").alias("length"),
        "doc_tokens",
        "ids",
    )


class OpenWindows:
    """Segment tree of partially filled windows, with one leaf for each amount of free space.

    Each node stores the maximum free space of any window in its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._windows[free_space] else 0
        while node := node >> 1:
            self._most_room[node] = (
                self._most_room[2 * node + 1] or self._most_room[2 * node]
            )

    def add(self, window: int, free_space: int) -> None:
        self._windows[free_space].append(window)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return it with its free space, or ``None`` if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        window = self._windows[free_space].pop()
        self._refresh(free_space)
        return window, free_space


def pack_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Run best-fit bin packing on ``lengths`` in the given order, and return the window and offset of each."""
    open_windows = OpenWindows(capacity)
    n_windows = 0
    placements = []
    for length in lengths:
        window, free_space = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        placements.append((window, capacity - free_space))
        if free_space > length:
            open_windows.add(window, free_space - length)
    return placements


def pack_chunks(
    chunks: DataFrame, capacity: int = 1024, batch_pieces: int = 20_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, preserving other columns.

    Each task packs about ``batch_pieces`` chunks at a time, longest first, breaking ties by ``doc_id`` and
    ``start``. Sequence ids are unique but not consecutive.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    hashed, n_chunks = with_row_hash(chunks, lit(1), batch_pieces)
    n_batches = max(1, math.ceil(n_chunks / batch_pieces))

    def pack_batch(batch):
        batch_id = batch["_batch"][0].as_py()
        batch = batch.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        windows, offsets = np.array(
            pack_best_fit(batch["length"].to_pylist(), capacity)
        ).T
        packed_batch = batch.drop_columns("_batch").append_column(
            "sequence_id", [windows * n_batches + batch_id]
        )
        return packed_batch.append_column("offset", [offsets])

    schema = (
        StructType(list(chunks.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    batched = hashed.withColumn("_batch", pmod(ROW_HASH, n_batches)).drop(ROW_HASH)
    return batched.groupBy("_batch").applyInArrow(pack_batch, schema)


def _unpack_id_lists(sequences: pa.Array) -> Columns:
    return {"ids": to_list_array(*unpack_ragged(sequences, ID_TYPE))}


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is already a power of two.
    """
    ordered_chunks = array_sort(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(ordered_chunks, lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").cast("int").alias("n_tokens"), token_ids.alias("ids")
    )
    pad_length = when(bit_count("n_tokens") > 1, capacity - col("n_tokens")).otherwise(
        0
    )
    padded = concat("ids", array_repeat(lit(pad_id), pad_length))
    return map_column(sequences, "ids", _unpack_id_lists, "ids array<int>").withColumn(
        "ids", padded
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's placement in sequences of 1,024 BPE tokens, with a checksum instead of its token ids."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``build_packing_plan`` columns plus each chunk's ``ids``, ready for ``assemble_sequences``."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens, and return one row per chunk."""
    return build_packing_plan(read_corpus(spark, data_dir), tokenizer_dir)
