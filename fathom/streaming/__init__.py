"""Structured Streaming jobs: landing captures, continuous ingestion, answering queries."""
