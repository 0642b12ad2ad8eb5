"""Batch jobs that read, validate and publish tables. Failed checks raise `Refused`."""
