"""Structured Streaming jobs: topic and folder ingest, and incremental
cleaned trips with their reports."""
