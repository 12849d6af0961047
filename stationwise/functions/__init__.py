"""Column expressions for wall-clock time, rounding, and CSV and JSON parsing."""
