"""Column expressions for date and amount parsing, merchant names, surrogate keys and outlier thresholds."""
