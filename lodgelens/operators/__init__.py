"""Domain-agnostic DataFrame operators that take columns and thresholds as arguments."""
