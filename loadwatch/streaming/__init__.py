"""Structured Streaming jobs: request scoring and capture, quarantine,
capture merging and joining, prediction-log ingest, and drift and quality
monitors that emit each period once, when it closes."""
