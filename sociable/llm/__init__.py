"""Training-data operators for language models: scoring, cleaning, deduplication, search, encoding and mixing."""
