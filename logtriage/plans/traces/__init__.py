"""Queries over the stack traces in container logs."""
