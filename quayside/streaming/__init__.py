"""Structured Streaming jobs: sensor ingest with two sinks, and stateful stream reports."""
