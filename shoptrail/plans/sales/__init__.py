"""Store sales: file ingestion, validation and reporting."""
