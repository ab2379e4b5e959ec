"""Explains why Spark applications failed on a YARN cluster, from the cluster's own logs."""

__version__ = "0.1.0"
