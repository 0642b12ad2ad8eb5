"""The exception that jobs raise when data or configuration fails validation."""


class Refused(ValueError):
    """A validation check failed. The message identifies the violated rule or offending keys."""
