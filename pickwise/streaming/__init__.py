"""Structured Streaming jobs: micro-batch handlers, upserts, windows and keyed state."""
