"""Market news processing: crawl ingestion, article cleaning, sentiment scoring, phrase extraction and embeddings."""
