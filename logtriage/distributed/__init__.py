"""Distributed building blocks that keep jobs parallel when keys are heavily skewed."""
