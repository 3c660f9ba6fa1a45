"""Structured Streaming jobs over the topic: ingest, keyed state and alerts."""
