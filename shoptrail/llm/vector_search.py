"""Exact top-k inner product search using vector approximation files (VA-files; Weber, Schek and Blott, 1998).

Vectors are stored in blocks. Each block quantizes every dimension into equal-width cells and stores a 6-bit cell index
per component. Scanning the cell indices gives bounds on the distance (the negated inner product) from a query to every
vector in the block. Exact vectors are then read in ascending order of lower bound, until the next bound exceeds the
k-th smallest distance found so far.

Index blocks are sharded into lanes and query blocks into bands, both of bounded size. Each (band, lane) pair forms a
tile and runs as a separate task. Within a tile, each query maintains a running top-k across blocks, and only those k
results are emitted.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    transform,
)

from shoptrail.llm.corpus import read_corpus
from shoptrail.llm.dealing import ROW_HASH, with_row_hash
from shoptrail.llm.ragged import lengths_to_bounds
from shoptrail.operators.partitions import partitions_for_rows
from shoptrail.operators.ranking import top_rows_per_group
from shoptrail.workspace import materialize

CELL_BITS = 6
# Approximate per-tile size limit, applied separately to the index vectors and to the queries plus their results.
TILE_SIDE_BYTES = 64 << 20

_BLOCK_SCHEMA = (
    "block int, n_bytes bigint, ids binary, vectors binary, lows binary, widths binary"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_BLOCKS_PER_FILE = 16
_RESULT_BYTES = 16
_QUERIES_PER_BATCH = 256
_READS_PER_BATCH = 8
_MAX_DISTANCE = np.iinfo(np.int64).max
_ROUNDING_TOLERANCE = 1e-9


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors, zero-padded to a common length."""
    rows = rows.sort_by("vec_id")
    list_array = rows["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return rows["vec_id"].to_numpy(), vectors


def _build_block_row(rows: pa.Table, **arrays: np.ndarray) -> pa.Table:
    metadata = {
        "block": rows["block"][:1],
        "n_bytes": [sum(array.nbytes for array in arrays.values())],
    }
    return pa.table(
        metadata | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _offset_type(widths: np.ndarray) -> np.dtype:
    """Return the narrowest dtype for a component's offset from the minimum of its dimension."""
    return np.min_scalar_type(-(int(widths.max()) << CELL_BITS))


def _pack_vectors(rows: pa.Table) -> dict[str, np.ndarray]:
    ids, vectors = _to_padded_matrix(rows)
    lows = vectors.min(axis=0)
    widths = ((vectors.max(axis=0) - lows) >> CELL_BITS) + 1
    return {
        "ids": ids,
        "vectors": (vectors - lows).astype(_offset_type(widths)),
        "lows": lows,
        "widths": widths,
    }


def _build_query_block(rows):
    return _build_block_row(rows, **_pack_vectors(rows))


def _build_index_block(rows):
    packed = _pack_vectors(rows)
    cells = (packed["vectors"] // packed["widths"]).astype(np.uint8)
    bit_planes = np.packbits(
        [cells.ravel() >> bit & 1 for bit in range(CELL_BITS)], axis=1
    )
    return _build_block_row(rows, **packed, cells=bit_planes)


def _unpack_int64(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int64)


@dataclass(frozen=True)
class _Block:
    """A block of exact vectors, stored as offsets and decoded on demand."""

    ids: np.ndarray
    offsets: np.ndarray
    lows: np.ndarray
    widths: np.ndarray

    @classmethod
    def read(cls, row: dict[str, pa.Scalar]) -> "_Block":
        ids = _unpack_int64(row["ids"])
        lows = _unpack_int64(row["lows"])
        widths = _unpack_int64(row["widths"])
        offsets = np.frombuffer(
            row["vectors"].as_buffer(), _offset_type(widths)
        ).reshape(len(ids), -1)
        return cls(ids, offsets, lows, widths)

    def vectors(self, indices: slice | np.ndarray) -> np.ndarray:
        return self.lows + self.offsets[indices]


class _KnnSearch:
    """Search state for a batch of queries: the distances and ids of each query's k nearest neighbours so far."""

    def __init__(self, block: _Block, start: int, k: int):
        self.block = block
        self.places = slice(start, start + _QUERIES_PER_BATCH)
        self.ids = block.ids[self.places]
        self.distances, self.nearest = np.full(
            (len(self.ids), k), _MAX_DISTANCE
        ), np.zeros((len(self.ids), k), np.int64)

    def queries(self, n_dims: int) -> np.ndarray:
        queries = np.zeros((len(self.ids), n_dims), np.int64)
        queries[:, : len(self.block.lows)] = self.block.vectors(self.places)[:, :n_dims]
        return queries

    def meet(
        self, query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray
    ) -> None:
        distances = np.hstack([self.distances[query_idx], distances])
        ids = np.hstack([self.nearest[query_idx], ids])
        top_k_idx = np.lexsort((ids, distances))[:, : self.nearest.shape[1]]
        self.distances[query_idx] = np.take_along_axis(distances, top_k_idx, 1)
        self.nearest[query_idx] = np.take_along_axis(ids, top_k_idx, 1)

    def result(self) -> pa.Table:
        is_valid = self.distances < _MAX_DISTANCE
        query_ids = np.repeat(self.ids, is_valid.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.nearest[is_valid],
                "score": -self.distances[is_valid],
            }
        )


@dataclass(frozen=True)
class _ApproximationFile:
    """The VA-file for one block: cell indices, the lowest cell's midpoint, and per-dimension error bounds."""

    block: _Block
    cells: np.ndarray
    origin: np.ndarray
    leeway: np.ndarray

    @classmethod
    def read(cls, row: dict[str, pa.Scalar]) -> "_ApproximationFile":
        block = _Block.read(row)
        bit_planes = np.frombuffer(row["cells"].as_buffer(), np.uint8).reshape(
            CELL_BITS, -1
        )
        cells = sum(
            np.unpackbits(plane, count=block.offsets.size) << bit
            for bit, plane in enumerate(bit_planes)
        )
        half_widths = (block.widths - 1) / 2
        # Cells are scanned in float32, so the error bound must also cover the sum's worst-case rounding error.
        rounding_error = (
            (len(half_widths) + 2)
            * float(np.finfo(np.float32).eps)
            * (block.widths << CELL_BITS)
        )
        max_error = (
            half_widths + rounding_error + _ROUNDING_TOLERANCE * np.abs(block.lows)
        )
        return cls(
            block,
            cells.reshape(block.offsets.shape).astype(np.float32),
            block.lows + half_widths,
            max_error,
        )

    def _candidates(
        self, search: _KnnSearch, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's candidates, pruned by its k-th distance or upper bound and sorted by lower bound."""
        ids, k = self.block.ids, search.nearest.shape[1]
        # Estimates are relative to the query's distance to the origin.
        estimates = (-queries.astype(np.float64) * self.block.widths).astype(
            np.float32
        ) @ self.cells.T
        origin_distances = -queries @ self.origin
        max_error = np.abs(queries) @ self.leeway
        self_match_starts = ids.searchsorted(search.ids)
        self_match_ends = ids.searchsorted(search.ids, "right")
        for i in np.flatnonzero(self_match_starts < self_match_ends):
            estimates[i, self_match_starts[i] : self_match_ends[i]] = np.inf

        thresholds = search.distances[:, -1] - origin_distances + max_error
        is_unfilled = search.distances[:, -1] == _MAX_DISTANCE
        kth = min(k, len(ids)) - 1
        thresholds[is_unfilled] = (
            np.partition(estimates[is_unfilled], kth, axis=1)[:, kth]
            + 2 * max_error[is_unfilled]
        )
        thresholds = np.minimum(thresholds, np.finfo(np.float32).max).astype(np.float32)
        query_idx, candidates = np.divmod(
            np.flatnonzero(estimates <= thresholds[:, None]), len(ids)
        )
        lower_bounds = (
            estimates[query_idx, candidates] + (origin_distances - max_error)[query_idx]
        )
        order = np.lexsort((lower_bounds, query_idx))
        return (
            candidates[order],
            lower_bounds[order],
            lengths_to_bounds(np.bincount(query_idx, minlength=len(queries))),
        )

    def improve(self, search: _KnnSearch) -> None:
        queries = search.queries(len(self.origin))
        candidates, lower_bounds, bounds = self._candidates(search, queries)
        cursors, ends = bounds[:-1].copy(), bounds[1:]
        active_idx = np.flatnonzero(cursors < ends)
        while len(active_idx):
            positions = cursors[active_idx, None] + np.arange(_READS_PER_BATCH)
            vector_idx = candidates.take(positions, mode="clip")
            exact_distances = -np.einsum(
                "qd,qrd->qr", queries[active_idx], self.block.vectors(vector_idx)
            )
            exact_distances[positions >= ends[active_idx, None]] = _MAX_DISTANCE
            search.meet(active_idx, exact_distances, self.block.ids[vector_idx])
            cursors[active_idx] += _READS_PER_BATCH
            active_idx = active_idx[cursors[active_idx] < ends[active_idx]]
            active_idx = active_idx[
                lower_bounds[cursors[active_idx]] <= search.distances[active_idx, -1]
            ]


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    rows = [dict(zip(tile.column_names, values)) for values in zip(*tile.columns)]
    query_blocks = [_Block.read(row) for row in rows if not row["cells"].is_valid]
    searches = [
        _KnnSearch(block, start, k)
        for block in query_blocks
        for start in range(0, len(block.ids), _QUERIES_PER_BATCH)
    ]
    if not searches:
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
        )
    for va_file in (
        _ApproximationFile.read(row) for row in rows if row["cells"].is_valid
    ):
        for search in searches:
            va_file.improve(search)
    return pa.concat_tables(search.result() for search in searches)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors whose norm is large
    enough (2 ** 31.5 after scaling) that their inner products could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = embeddings.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    return valid_df.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def _materialize_blocks(
    vectors: DataFrame, block_size: int, pack_fn: Callable, columns: str
) -> tuple[DataFrame, int, int]:
    """Materialize one row per block of vectors and return the DataFrame, block count and total size in bytes."""
    hashed, n_vectors = with_row_hash(
        vectors.select("vec_id", col("vector").cast("array<bigint>")),
        lit(1),
        block_size,
    )
    n_blocks = max(1, math.ceil(n_vectors / block_size))
    n_files = max(
        min(n_blocks, vectors.sparkSession.sparkContext.defaultParallelism),
        math.ceil(n_blocks / _BLOCKS_PER_FILE),
    )
    assigned = hashed.select(
        "vec_id", "vector", pmod(ROW_HASH, n_blocks).cast("int").alias("block")
    )
    blocks = materialize(
        assigned.repartitionById(n_files, "block")
        .groupBy("block")
        .applyInArrow(pack_fn, columns),
        "vectors",
    )
    return blocks, n_blocks, blocks.agg(F.sum("n_bytes")).first()[0] or 0


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, block_size: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize_embeddings``; extra columns are ignored. A query never
    matches rows with its own id, and gets fewer than ``k`` results if there are not enough other vectors. Ties are
    broken by ascending ``vec_id``. Vectors of unequal length are zero-padded. Duplicate vectors are matched
    separately, while queries are deduplicated by id, keeping the lexicographically smallest vector. The result is
    empty if either input is empty.
    """
    spark = vectors.sparkSession
    index, n_blocks, index_bytes = _materialize_blocks(
        vectors, block_size, _build_index_block, f"{_BLOCK_SCHEMA}, cells binary"
    )
    distinct_queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query_blocks, n_query_blocks, query_bytes = _materialize_blocks(
        distinct_queries, block_size, _build_query_block, _BLOCK_SCHEMA
    )
    n_results = n_query_blocks * block_size * k

    # The index is replicated once per band and the queries once per lane, so use only as many bands and lanes as
    # needed to bound the tile size and balance tiles across cores.
    n_cores = spark.sparkContext.defaultParallelism
    n_bands = min(
        n_query_blocks,
        math.ceil((query_bytes + _RESULT_BYTES * n_results) / TILE_SIDE_BYTES),
    )
    tiles_per_core = max(
        1, math.ceil(n_bands * index_bytes / TILE_SIDE_BYTES / n_cores)
    )
    n_lanes = min(n_blocks, math.ceil(tiles_per_core * n_cores / n_bands))
    index_side = index.withColumns(
        {"lane": col("block") % n_lanes, "band": _explode_range(n_bands)}
    )
    query_side = query_blocks.withColumns(
        {"lane": _explode_range(n_lanes), "band": col("block") % n_bands}
    )
    combined = index_side.unionByName(query_side, allowMissingColumns=True).withColumn(
        "tile", expr(f"band * {n_lanes} + lane")
    )
    tiles = combined.repartitionById(n_bands * n_lanes, "tile").groupBy("tile")
    tile_results = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k), _RESULT_SCHEMA
    )
    by_query = tile_results.repartition(
        partitions_for_rows(spark, n_lanes * n_results), "query_id"
    )
    top_k = top_rows_per_group(by_query, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by inner product for every embedding whose id is divisible by 50."""
    vectors = quantize_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
