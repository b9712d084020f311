"""Readers of the raw topic, host text and tables, and the writers of alerts,
raw records and the archive."""
