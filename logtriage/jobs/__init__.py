"""Batch jobs for failure reporting, ResourceManager and container log ingestion, and incremental table updates."""
