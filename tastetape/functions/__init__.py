"""Column expressions for text, dates, vectors, information theory, seeded random sampling and HTML."""
