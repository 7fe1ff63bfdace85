"""Column expressions: line parsing, price reading and report text."""
