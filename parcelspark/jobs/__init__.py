"""Batch jobs that execute plans, write tables and report metrics."""
