"""Silver layer: cleaning of raw feeds, and data quality checks for unparseable values and dropped rows."""
