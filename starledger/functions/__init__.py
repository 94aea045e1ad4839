"""Column expressions for parsing and validating lines, timestamps, keys and JSON records."""
