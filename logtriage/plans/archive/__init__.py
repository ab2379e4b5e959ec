"""Queries that archive the logs first, then read from the archive."""
