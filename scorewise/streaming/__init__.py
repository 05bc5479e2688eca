"""Structured Streaming jobs: scoring arriving accounts and monitoring scoring runs."""
