import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm.corpus import get_tokenizer_path
from shoptrail.llm.packing import assemble_sequences
from tests.llm.samples import documents, edge_case_rows, generate_words, collect_records

COLUMNS = [
    ("doc_id", "bigint"),
    ("text", "string"),
    ("lang", "string"),
    ("source", "string"),
    ("n_chars", "bigint"),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus_dir(tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "quality": pa.array([1], pa.int32())}),
        tmp_path / "labels.parquet",
    )
    return tmp_path


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    rng = random.Random(0)
    first, second, third, fourth, passage = (
        " ".join(generate_words(rng, 100)) for _ in range(5)
    )
    # The email address is synthetic test data.
    texts = [
        f"{second} {'spam ' * 100}",
        f"{first} {passage}",
        f"{first} {passage}",
        f"{first} {passage} and a few words more",
        f"{second} {passage} {third}",
        f"{fourth} write to ann@example.com",
        passage,
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    expected = {1: texts[1], 4: f"{second} {third}", 5: f"{fourth} write to [EMAIL]"}

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json", None))
    token_counts = Counter()
    for chunk in collect_records(corpus_pipeline.run(spark, str(corpus_dir))):
        token_counts[chunk["doc_id"]] += chunk["length"]
    assert token_counts == {
        doc_id: len(tokenizer.encode(text).ids) + 1 for doc_id, text in expected.items()
    }


def test_identifying_terms_are_redacted_after_deduplication(spark, corpus_dir):
    rng = random.Random(0)
    body, *other_texts = (" ".join(generate_words(rng, 100)) for _ in range(4))
    # The name and email address are synthetic test data.
    pii_text = f"{body} ask Quenby at quenby.27@example.com"
    docs_df = documents(spark, list(enumerate([pii_text, pii_text, *other_texts])))
    for name in ("near_duplicates", "repeated_passages", "personal_data"):
        docs_df = STAGES[name](spark, docs_df, str(corpus_dir))
    assert sorted(row["text"] for row in collect_records(docs_df)) == sorted(
        [f"{body} ask [REDACTED] at [EMAIL]", *other_texts]
    )


def test_assembles_sequences_from_saved_output_only(spark, corpus_dir):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, n_words)) for n_words in (100, 100, 1500)]
    # The email addresses are synthetic test data.
    rows = list(
        enumerate(f"{text} write to ann{n}@example.com" for n, text in enumerate(texts))
    )
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(corpus_dir)).write.parquet(str(corpus_dir / "saved"))

    saved_df = spark.read.parquet(str(corpus_dir / "saved"))
    tokens_by_doc = [[] for _ in texts]
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(saved_df))
    }
    for chunk in collect_records(saved_df.orderBy("start")):
        tokens_by_doc[chunk["doc_id"]] += sequences[chunk["sequence_id"]][
            chunk["offset"] :
        ][: chunk["length"]]
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json", None))
    assert tokens_by_doc == [
        [*tokenizer.encode(f"{text} write to [EMAIL]").ids, 0] for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [*range(5000, 5008), 5010, 5011]),
        ("near_duplicates", [1]),
        ("repeated_passages", [1]),
        ("personal_data", []),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_rows(spark, corpus_dir, name, dropped):
    duplicate_text, null_id_text = (
        " ".join(generate_words(random.Random(seed), 30)) for seed in (1, 2)
    )
    rows = [
        (doc_id, f"new {text}" if doc_id == 5009 else text)
        for doc_id, text in edge_case_rows()
    ]
    rows += [(1, duplicate_text), (1, duplicate_text), (None, null_id_text)]
    result_df = STAGES[name](spark, documents(spark, rows), str(corpus_dir))
    retained_rows = [row for row in collect_records(result_df) if not row.get("start")]
    assert Counter(row["doc_id"] for row in retained_rows) == Counter(
        doc_id for doc_id, _ in rows
    ) - Counter(dropped)
    if name != "packing":
        assert result_df.dtypes == COLUMNS
        assert all(
            row["n_chars"] == len(row["text"])
            for row in retained_rows
            if row["text"] is not None
        )


def test_empty_table(spark, corpus_dir):
    documents(spark, []).write.parquet(str(corpus_dir / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(corpus_dir)).isEmpty()
