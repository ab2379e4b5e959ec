"""Queries that join the ResourceManager and container logs to report on each failed attempt."""
