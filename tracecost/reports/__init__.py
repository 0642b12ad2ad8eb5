"""Exact reports. Spend reports expect priced rows from `price` or a stored attempts table."""
