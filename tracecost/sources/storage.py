"""File operations and scratch directories on the cluster's Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class HadoopPath:
    """A file or directory accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size_in_bytes(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, destination: HadoopPath) -> None:
        """Move this file or directory to ``destination``, which must not already exist."""
        self._files.mkdirs(destination._path.getParent())
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"could not move {self.uri()} to {destination.uri()}")

    def create_temporary_folder(self) -> None:
        """Create this directory and delete it on application exit. It must not already exist."""
        if self._files.exists(self._path):
            raise FileExistsError(self.uri())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def make_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` for results that must outlive the run."""
    return f"{_get_scratch_root(spark)}/tracecost-{label}-{generate_unique_name()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    scratch_dir = HadoopPath(spark, make_persistent_path(spark, label))
    scratch_dir.create_temporary_folder()
    return scratch_dir.uri()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so the result survives executor loss."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
