"""Cluster failure analytics on the tables built by ``logtriage.operators``."""
