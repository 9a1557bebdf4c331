"""Column expressions: label cleaning, parsing of raw text, content keys and exact decimal ratios."""
