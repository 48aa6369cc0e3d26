"""Batch jobs that compose operators and persist their output. Every job is safe to rerun."""
