"""Structured Streaming jobs: log ingestion and hourly rollups kept current as files arrive."""
