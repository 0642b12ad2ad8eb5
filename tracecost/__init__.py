"""Cost analytics over AI-agent traces, on Apache Spark."""

__version__ = "0.1.0"
