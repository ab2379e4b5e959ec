"""Queries for failure rates, rankings and trends."""
