"""Readers of raw log text and landed log tables, and writers of results."""
