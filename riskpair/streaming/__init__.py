"""Structured Streaming jobs: incremental scoring and live monitoring aggregates."""
