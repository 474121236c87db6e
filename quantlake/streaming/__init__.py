"""Structured Streaming jobs that keep stored tables current as files arrive."""
