"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All stages except the last
return the ``documents`` table schema and ignore extra columns. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptrail.llm.corpus import read_corpus
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.packing import pack_tokens
from shoptrail.llm.personal_data import redact_personal_data
from shoptrail.llm.quality_rules import keep_good_documents
from shoptrail.llm.repeated_passages import remove_repeated_passages
from shoptrail.workspace import materialize_with_cleanup

_METADATA_COLUMNS = ("lang", "source")
_COLUMNS = ("doc_id", "text", *_METADATA_COLUMNS, "n_chars")


def _recompute_n_chars(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", length("text").cast("bigint")).select(*_COLUMNS)


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_good_documents(
        docs.select(*_COLUMNS), read_corpus(spark, data_dir, "labels")
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group.

    Rows with a null ID or no words are always kept.
    """
    return drop_near_duplicates(docs.select(*_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages of 20 or more words, and drop documents that had every word removed.

    Null text becomes an empty string.
    """
    deduplicated_df = remove_repeated_passages(docs, carry=_METADATA_COLUMNS)
    return _recompute_n_chars(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII and terms that could reveal it. All rows are kept, and null text becomes an empty string."""
    return _recompute_n_chars(redact_personal_data(docs, carry=_METADATA_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row's tokens into 1,024-token sequences. Null or empty text produces only an end token.

    Each segment includes its token ``ids``, so ``assemble_sequences`` needs only the saved output.
    """
    return pack_tokens(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, deduplicate, redact and pack the documents, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, data_dir), name)
    return docs
