"""Corpus table schemas, and helpers for applying NumPy functions to their rows in size-limited batches."""

import os
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, crc32, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.ragged import lengths_to_bounds, run_bounds
from shoptrail.operators.partitions import repartition_small_scan
from shoptrail.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<double>",
}
BATCH_SIZE = 2 << 20

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return read_table(spark, data_dir, name, SCHEMAS)


def get_tokenizer_path(filename: str, directory: str | None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null becomes empty) and ``extra_cols``, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Rows with a null ID belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``quality`` per document, ignoring null IDs and labels other than 0 or 1."""
    valid_df = labels.select("doc_id", "quality").where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    return valid_df.groupBy("doc_id").agg(avg("quality").alias("quality"))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def _split_batch(
    batch: pa.RecordBatch, column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    values = batch[column]
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    bounds = run_bounds(
        lengths_to_bounds(lengths.fill_null(0).to_numpy())[:-1] // target_size
    )
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace a string or array column with the ``output_ddl`` columns computed by ``func``.

    ``func`` receives about ``batch_size`` bytes or array elements at a time and must return one row per input row.
    Individual values are never split across batches.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    schema = StructType(
        [df.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches):
        for batch in batches:
            for sub_batch in _split_batch(batch, column, batch_size):
                columns = {name: sub_batch[name] for name in passthrough_cols} | func(
                    sub_batch[column]
                )
                yield from to_arrow_table(columns, arrow_schema).to_batches()

    return repartition_small_scan(df).mapInArrow(process_batches, schema)
