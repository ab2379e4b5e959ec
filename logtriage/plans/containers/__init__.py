"""Queries that store, search and summarize container logs."""
