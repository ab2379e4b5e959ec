"""Queries that fit a model to the logs."""
