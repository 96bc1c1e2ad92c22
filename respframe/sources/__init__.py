"""Readers for raw experiment, annotation and embedding data, and the shard store the data is written to."""
