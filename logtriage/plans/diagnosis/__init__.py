"""Queries for diagnostic signals, failure diagnoses and rule quality."""
