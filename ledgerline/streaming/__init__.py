"""Structured Streaming jobs: continuous feed ingestion and HLC stamping merged into the event store."""
