"""Readers for trace files and settings, and table storage utilities."""
