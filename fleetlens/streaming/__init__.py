"""Structured Streaming jobs that ingest files from a landing directory. Results are unaffected by restarts."""
