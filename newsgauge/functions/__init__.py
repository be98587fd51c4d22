"""Column expressions for text cleaning, terms, CSV fields and predictions."""
