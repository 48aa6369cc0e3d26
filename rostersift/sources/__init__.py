"""Readers and writers that encapsulate the storage layout."""
