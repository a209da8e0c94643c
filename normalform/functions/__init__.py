"""Column expressions for text, dates, numbers, CSV syntax and SQL literals."""
