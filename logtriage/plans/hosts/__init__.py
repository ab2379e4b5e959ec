"""Queries for host-level failure analysis."""
