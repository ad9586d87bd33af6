"""Structured Streaming jobs: ingestion with quarantine, stateful batching, upserts."""
