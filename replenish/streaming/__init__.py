"""Structured Streaming jobs that keep the fact, marts and order tables current."""
