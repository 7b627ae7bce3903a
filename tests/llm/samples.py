"""Small synthetic corpora with injected duplicates and edge-case rows."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "an be ci do é fu ga hi jo ku la mi no pü ra si tu 語".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    _shard _tie _batch _salt answer base_failed block bucket class_id copies draw entity held_out ids kept label length
    _draw _copies _first _copy
    n_words node offset place quality rank removed row score set_id shard spans start stratum term text_hash vector
"""


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_overlapping_rows(seed: int, count: int = 80) -> Rows:
    """Generate texts from random words and slices of a few shared passages, with mixed whitespace and unordered ids."""
    rng = random.Random(seed)
    passages = [generate_words(rng, 70) for _ in range(4)] + [
        ["la"] * 60,
        ["one", "two", "three"] * 20,
    ]
    rows = []
    for doc_id in rng.sample(range(-50, 1000), count):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(40)
            words += (
                generate_words(rng, rng.randint(0, 25))
                + rng.choice(passages)[start : start + rng.randint(5, 45)]
            )
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" "] * 40 + ["\n", "\t", "  ", "\r\n"])
                    for word in words
                ),
            )
        )
    return rows


def edge_case_rows(first_id: int = 5000) -> Rows:
    """Return rows with distinct ids covering null, empty, blank and very long texts, long words and unusual characters."""
    long_text = " ".join(generate_words(random.Random(0), 30_000))
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "\x00 a\x00b \x00",
        "no break here \x1c 😀 ▁",
        "y" * 3000,
        "y" * 2999,
    ]
    return list(enumerate([*texts, long_text, long_text[-4000:], None, ""], first_id))


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame, with extra columns whose names collide with the operators' internal columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    metadata_columns = {
        "lang": lit("en"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    return with_conflicting_columns(df.withColumns(metadata_columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in _CONFLICTING_COLUMNS.split())
    )


def create_labels_df(
    spark: SparkSession, rows: list[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def collect_records(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def collect_by_id(result: DataFrame) -> dict[int | None, dict]:
    rows = collect_records(result)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def mask_to_spans(mask: list[bool]) -> list[dict]:
    flags = "".join("x" if flag else " " for flag in mask)
    return [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer("x+", flags)
    ]
