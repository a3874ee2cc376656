"""Column expressions: parsing, calendar arithmetic, text and fees."""
