"""Structured Streaming ingest of export files from a landing folder."""
