"""Generic DataFrame operators that take column names and contain no insurance-specific logic."""
