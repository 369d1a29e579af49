"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.session import create_report_df

OUTAGE_MESSAGE = "made-up outage"
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def data_dir(scale: str) -> str:
    """Return the folder of exported tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file://").removeprefix("file:"))


def get_scanned_folders(df: DataFrame) -> set[str]:
    """Return the folders scanned after partition pruning."""
    return {unquote(file).rsplit("/", 1)[0] for file in df.inputFiles()}


def make_df(spark: SparkSession, ddl: str, *rows: Sequence) -> DataFrame:
    return create_report_df(spark, rows, ddl)


def to_multiset(data: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset for order-insensitive comparison, treating NaNs as equal."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def failing(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra partition whose task fails."""
    first_field, *other_fields = df.schema
    error_col = F.when(F.col("id") >= 0, F.raise_error(OUTAGE_MESSAGE)).cast(
        first_field.dataType
    )
    null_cols = [F.lit(None).cast(field.dataType) for field in other_fields]
    return df.union(df.sparkSession.range(0, 1, 1, 1).select(error_col, *null_cols))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle in the query plan."""
    execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet files in ``folder``."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            path_pattern = file / "*.parquet" if file.is_dir() else file
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM '{path_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns, types and rows match DuckDB's result, with a small tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_multiset(_to_tuples(actual))
    expected_rows = to_multiset(_to_tuples(expected))
    extra = sorted(
        (actual_rows - expected_rows).elements(), key=_sort_key_without_doubles
    )
    missing = sorted(
        (expected_rows - actual_rows).elements(), key=_sort_key_without_doubles
    )
    message = f"extra {str(extra[:3])[:900]}, lacking {str(missing[:3])[:900]}"
    assert len(extra) == len(missing), message
    assert all(
        all(map(_close, *pair)) for pair in zip(extra, missing, strict=True)
    ), message


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "instant" if getattr(data_type, "tz", None) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _to_comparable(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "not a number"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return tuple(value) if isinstance(value, list) else value


def _sort_key_without_doubles(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-10)
    return one == other
