"""Structured Streaming jobs: delivery ingestion, quarantine and monthly aggregates."""
