"""Structured Streaming jobs over the tree and correction feeds, and their idempotent keyed sink."""
