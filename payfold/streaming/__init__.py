"""Structured Streaming jobs with exactly-once epoch-folder sinks."""
