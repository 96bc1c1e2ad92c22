"""Structured Streaming versions of the jobs that ingest files incrementally."""
