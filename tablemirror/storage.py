"""Shared storage utilities: scratch tables that survive executor loss, and small-file I/O."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablemirror.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
UNIQUE_ID_PATTERN = "[0-9]{20}_[0-9a-f]{8}"


def generate_unique_id() -> str:
    """Generate an ID that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is used for intermediate data.

    Local sessions fall back to a temporary directory. On a cluster it must be configured, because
    executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablemirror-"))
    return sc.getCheckpointDir()


class Scratch:
    """A scratch folder in shared storage for one job's intermediate tables.

    When used as a context manager, it deletes the folder on exit. Otherwise the folder is kept,
    which is required when returning a lazily evaluated DataFrame that reads from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{get_shared_folder(spark)}/scratch_{generate_unique_id()}"

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        _remove(self._spark, self._folder)

    def new_path(self) -> str:
        """Return a unique, unused path in the scratch folder."""
        return f"{self._folder}/{generate_unique_id()}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and read it back, truncating lineage and providing size statistics."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` like :meth:`save`, computing aggregate ``metrics`` in the same pass."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return self.save(df.observe(observation, *metric_exprs)), observation.get


@contextmanager
def new_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder path under ``parent``, and delete the folder if the block raises."""
    folder = f"{parent}/{generate_unique_id()}"
    try:
        yield folder
    except Exception:
        _remove(spark, folder)
        raise


class ManagedFolders:
    """Tracks the folders it creates and restricts deletion to them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    @contextmanager
    def new(self, parent: str) -> Iterator[str]:
        """Yield a path from :func:`new_folder` and track it as managed."""
        with new_folder(self._spark, parent) as folder:
            self._made.add(folder)
            yield folder

    def remove(self, folder: str) -> bool:
        """Delete ``folder`` if this instance created it or its parent, and return whether it did."""
        is_managed = not self._made.isdisjoint({folder, folder.rsplit("/", 1)[0]})
        if is_managed:
            _remove(self._spark, folder)
        return is_managed


class FolderSize(NamedTuple):
    """The number and total size of the data files in a folder."""

    files: int
    bytes: int


def get_folder_size(spark: SparkSession, folder: str) -> FolderSize:
    """Return the number and total size of the Spark part files directly under ``folder``."""
    fs, path = _resolve(spark, folder)
    statuses = fs.listStatus(path)
    sizes = [
        status.getLen()
        for status in statuses
        if status.getPath().getName().startswith("part-")
    ]
    return FolderSize(len(sizes), sum(sizes))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    folder, name = file_path.rsplit("/", 1)
    fs, target_path = _resolve(spark, file_path)
    _, temp_path = _resolve(spark, f"{folder}/.{name}.{generate_unique_id()}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not create {file_path}")


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file into a string."""
    fs, path = _resolve(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _remove(spark: SparkSession, managed_folder: str) -> None:
    fs, path = _resolve(spark, managed_folder)
    fs.delete(path, True)


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
