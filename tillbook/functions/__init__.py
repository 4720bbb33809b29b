"""Column expressions for money, dates and CSV text, using built-in Spark functions."""
