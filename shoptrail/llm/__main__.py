"""Entry point that registers the training data jobs and runs the shoptrail CLI."""

from shoptrail.cli import main
from shoptrail.jobs import job
from shoptrail.llm.language_model import language_model_scores
from shoptrail.llm.near_duplicates import near_duplicate_classes
from shoptrail.llm.packing import packed_documents
from shoptrail.llm.personal_data import personal_data_report
from shoptrail.llm.quality_classifier import quality_scores
from shoptrail.llm.quality_rules import quality_verdicts
from shoptrail.llm.repeated_passages import repeated_passage_report
from shoptrail.llm.sentence_pieces import piece_round_trip
from shoptrail.llm.shared_bytes import shared_bytes_report
from shoptrail.llm.vector_search import nearest_embeddings

CORPUS_JOBS = (
    language_model_scores,
    near_duplicate_classes,
    nearest_embeddings,
    packed_documents,
    personal_data_report,
    piece_round_trip,
    quality_scores,
    quality_verdicts,
    repeated_passage_report,
    shared_bytes_report,
)

if __name__ == "__main__":
    for function in CORPUS_JOBS:
        job(function)
    main()
