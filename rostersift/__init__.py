"""Spark jobs for cleaning up contact lists across many accounts."""

__version__ = "0.1.0"
