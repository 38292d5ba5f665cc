"""Structured Streaming jobs that keep per-key totals up to date as files arrive."""
