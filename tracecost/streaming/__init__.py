"""Structured Streaming jobs that ingest Parquet files from landing directories.

Each run processes all new files and then stops. Sessions can arrive days late, so no job uses a
watermark. Output tables are independent of file order, batch boundaries and restarts.
"""
