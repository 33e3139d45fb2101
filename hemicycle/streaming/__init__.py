"""Structured Streaming jobs over landed files: flatten, late files, summaries, pairs, member changes."""
