"""Test data builders and brute-force reference implementations of the library's logic."""
