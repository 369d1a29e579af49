"""Streaming file source for extracts in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_FILES_PER_TRIGGER = 1_000


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files in ``folder`` as a stream, processing each file once.

    The schema is explicit, so an unexpected file cannot change it. A backlog is processed in
    micro-batches of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).load(folder)
