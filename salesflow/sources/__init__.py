"""Readers for landed topics and stored tables."""
