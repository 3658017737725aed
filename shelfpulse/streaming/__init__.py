"""Structured Streaming jobs that incrementally update the curated tables as files arrive."""
