"""The ingestion runs as Structured Streaming jobs over the landed-file listing."""
