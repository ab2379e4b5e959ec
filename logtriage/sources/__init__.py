"""Readers for logs in text files and Parquet tables, and writers for results."""
