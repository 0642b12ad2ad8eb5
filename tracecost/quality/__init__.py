"""Data quality checks. Each returns a DataFrame and has a ``require_`` variant that raises."""
