"""Fixtures shared with the rest of the tests."""
