"""Models trained on logs and manual labels, for failures that rule-based diagnosis does not explain."""
