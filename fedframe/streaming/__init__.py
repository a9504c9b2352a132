"""Structured Streaming jobs: merges and pools kept current as data arrives."""
