"""Output directory of a file-based pipeline stage, stored as plain Parquet partitioned by shard.

Each run writes under ``_runs/``, which Parquet readers ignore, and moves its shards into place once
they are complete. The previous run's shards are archived under ``_runs/``, so readers never see
duplicates and nothing is deleted. The ``_SUCCESS`` marker is absent while shards are being moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracecost.errors import Refused
from tracecost.sources.storage import HadoopPath, generate_unique_name

# Partition by a copy of ``shard``: partition values cannot distinguish '007' from 7, or '' from null.
SHARD_PARTITION_COL = "by_shard"

_RUNS = "_runs"
_COMPLETE = "_SUCCESS"
_BUILT_FROM = "_built_from"


class StageFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def built_from(self) -> str | None:
        """Return the input fingerprint of the last completed run, or None if there is none."""
        return (
            self._at(_BUILT_FROM).read_text()
            if self._at(_BUILT_FROM).exists()
            else None
        )

    def require_complete(self) -> None:
        """Raise if a run was interrupted while moving shards. Non-stage directories always pass."""
        if self._at(_RUNS).exists() and not self._at(_COMPLETE).exists():
            raise Refused(f"the stage that writes {self.path} has not finished")

    def replace(self, rows: DataFrame) -> tuple[DataFrame, str]:
        """Replace the output with ``rows`` and return the stored data and this run's directory."""
        entries = [name for name in self._at("").children() if not name.startswith(".")]
        stage_entries = [
            name
            for name in entries
            if name.startswith(("_", f"{SHARD_PARTITION_COL}="))
        ]
        if entries and (stage_entries != entries or _RUNS not in entries):
            raise Refused(f"{self.path} holds files that no stage wrote")

        run_dir = f"{_RUNS}/{generate_unique_name()}"
        writer = rows.withColumn(SHARD_PARTITION_COL, col("shard")).write.partitionBy(
            SHARD_PARTITION_COL
        )
        writer.parquet(f"{self.path}/{run_dir}/new")
        if not self._shards(f"{run_dir}/new"):
            # Write an empty file so the next stage can still infer the schema.
            rows.limit(0).write.parquet(
                f"{self.path}/{run_dir}/new/{SHARD_PARTITION_COL}=none"
            )

        markers = [name for name in (_BUILT_FROM, _COMPLETE) if name in entries]
        for name in (*markers, *self._shards("")):
            self._at(name).move_to(self._at(f"{run_dir}/replaced/{name}"))
        for name in self._shards(f"{run_dir}/new"):
            self._at(f"{run_dir}/new/{name}").move_to(self._at(name))
        self._at(_COMPLETE).write_text("")
        reader = self.spark.read.schema(rows.schema).option("recursiveFileLookup", True)
        return reader.parquet(self.path), f"{self.path}/{run_dir}"

    def finish(self, fingerprint: str) -> None:
        """Record the input fingerprint so that a resumed job can skip this stage."""
        self._at(_BUILT_FROM).write_text(fingerprint)

    def _at(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{relative_path}")

    def _shards(self, subdir: str) -> list[str]:
        return [
            name
            for name in self._at(subdir).children()
            if name.startswith(f"{SHARD_PARTITION_COL}=")
        ]
