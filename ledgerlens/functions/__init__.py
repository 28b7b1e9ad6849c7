"""Column expressions: parsing, period labels and aggregate functions."""
