"""Structured Streaming jobs that incrementally update tables as forms and predictions arrive."""
