"""Structured Streaming jobs. Each runs continuously, on a schedule, or over a stored backlog."""
