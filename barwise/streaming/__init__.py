"""Structured Streaming jobs: exactly-once ingest with quarantine, and the
market summary kept current under corrections."""
