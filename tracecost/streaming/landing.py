"""Read a landing directory as a stream and apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracecost.errors import Refused
from tracecost.sources.storage import HadoopPath
from tracecost.sources.tables import Table

# By default Spark skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the block and unpersist it on exit.

    Partitions lost with an executor are recomputed from the source files.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. An interrupted batch is replayed on restart with the same id."""

    rows: DataFrame
    id: str


@dataclass(frozen=True)
class LandingZone:
    """A landing directory and the checkpoint that tracks one job's progress through its files.

    ``max_files_per_batch`` splits a large backlog into separately checkpointed micro-batches.
    """

    spark: SparkSession
    source: str
    checkpoint: str
    max_files_per_batch: int = 10_000

    def read(self, schema: StructType) -> DataFrame:
        """Return a stream of the rows in the landed Parquet files."""
        return self._stream("parquet", schema)

    def paths(self) -> DataFrame:
        """Return a stream of each landed file's ``path``, without opening the files."""
        return self._stream("binaryFile", _BINARY_FILE_SCHEMA).select("path")

    def drain(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        target_table: Table,
    ) -> None:
        """Call ``process_batch`` on each micro-batch of unprocessed files, then stop.

        If it raises `Refused`, the stream stops and the error is re-raised. The failed
        batch is retried on the next run.
        """
        validation_errors = []

        def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            try:
                if batch_number > 0 and not target_table.exists():
                    raise Refused(
                        f"{target_table.name} is gone, so {self.checkpoint} cannot be resumed"
                    )
                process_batch(MicroBatch(batch_df, f"{query_id}-{batch_number}"))
            except Refused as error:
                validation_errors.append(error)
                raise

        writer = stream.writeStream.foreachBatch(handle_batch).trigger(
            availableNow=True
        )
        query = writer.start(checkpointLocation=self.checkpoint)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if validation_errors:
                raise validation_errors[0] from None
            raise
        finally:
            query.stop()

    def _stream(self, file_format: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.readStream.format(file_format).schema(schema)
        reader = reader.options(
            maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=self.max_files_per_batch
        )
        if not HadoopPath(self.spark, self.source).is_file():
            return reader.load(self.source)
        # File streams accept only directories and globs, so express a single file as a glob.
        directory, separator, file_name = self.source.rpartition("/")
        return reader.load(f"{directory}{separator}{{{file_name}}}")
