"""Structured Streaming jobs that incrementally update the monitor's tables as files arrive."""
