"""Text corpus ingestion, word ID encoding, n-gram extraction and indexing."""
