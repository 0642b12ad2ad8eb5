"""SparkSession setup for the CLI. Jobs can run on any classic (non-Connect) session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # Only affects how timestamps are displayed; dates and months are always computed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A trace session can hold megabytes of messages and reader batches cannot spill, so the default
    # of 4096 rows runs out of memory. The smaller batch slows flat table scans by about 10%.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    # For the same reason, the writer must not buffer 100 rows before its first page size check.
    "spark.hadoop.parquet.page.size.row.check.min": "1",
    # Recording a Python call site for each expression costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("tracecost").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
