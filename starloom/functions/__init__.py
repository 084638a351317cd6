"""Column expressions: text parsing, dates, statistics and vectors."""
