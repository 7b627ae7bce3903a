"""Train a document quality classifier on labelled examples and score a corpus with it."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from shoptrail.llm.byte_network import ByteNetwork, train_network
from shoptrail.llm.corpus import (
    in_fold,
    map_column,
    aggregate_quality_labels,
    read_corpus,
    select_texts,
)

QUALITY_THRESHOLD = 0.7


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample untruncated labelled texts in a seeded random order, up to ``max_rows`` and ``max_bytes``."""
    texts = select_texts(docs).withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    candidates = (
        sizes.join(aggregate_quality_labels(labels), "doc_id")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("draw"))
    sampled = candidates.select(
        "draw", "quality", cumulative_bytes.alias("so_far")
    ).filter(col("so_far") <= max_bytes)
    examples = (
        texts.join(broadcast(sampled), "draw")
        .select("draw", "text", "quality")
        .distinct()
    )
    return examples.toArrow().sort_by("draw")


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a byte network on a random sample of at most ``max_rows`` labelled texts and ``max_bytes`` bytes.

    ``labels`` has ``doc_id`` and ``quality``. Labels other than 0 and 1, including nulls, are ignored, and multiple
    labels for a document are averaged. Duplicate rows count once. With no labels, every text scores 0.5.
    """
    examples = _sample_training_examples(docs, labels, max_rows, max_bytes, seed)
    return train_network(
        examples["text"].combine_chunks(), examples["quality"].to_numpy(), steps, seed
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and ``score`` (the probability of good quality) for each input row.

    The score depends only on the text, which is never truncated. Null text is scored as the empty string, which is
    encoded as one chunk of padding. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_texts(docs, *carry)
    return map_column(
        texts,
        "text",
        lambda batch: {"score": network.probabilities(batch)},
        "score double",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels of three quarters of the documents, then score the quality of every document."""
    docs = read_corpus(spark, data_dir)
    is_holdout = in_fold(4, 2)
    network = fit_quality_network(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_holdout)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, network).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )
