"""Structured Streaming jobs that incrementally update lake tables as responses and rows arrive."""
