"""Restaurant guide pipelines: data dump ingestion, business profiling and recommendations."""
