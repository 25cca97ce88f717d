"""Column expressions: text cleaning, keys and label encoding."""
