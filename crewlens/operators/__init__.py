"""Generic DataFrame operators with no HR-specific logic."""
