"""Queries that read only the ResourceManager log."""
