"""Network traffic pipelines: CSV ingestion and bandwidth model training, evaluation and release."""
