"""Structured Streaming jobs. Results are independent of batching, arrival order and restarts."""
