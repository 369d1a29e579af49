"""Jobs that publish the laboratory tables for downstream consumers to discover and query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemirror.lab import dataset
from tablemirror.lab.dataset import create_empty_mirror, read
from tablemirror.session import create_report_df
from tablemirror.sources.base import SourceTable
from tablemirror.sources.catalog import read_by_name, register_view
from tablemirror.sources.partitioned import read_partitioned, write_partitioned
from tablemirror.storage import Scratch

_TIME_ZONE_KEY = "spark.sql.session.timeZone"


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous specimens, then atomically overwrite with the current data and schema."""
    table = create_empty_mirror(spark).table("specimens")
    table.replace(read(spark, data_dir, "specimens_prev"))
    table.replace(read(spark, data_dir, "specimens"))
    return table.read()


SNAPSHOT_REPLACE_SQL = "SELECT * FROM specimens"


def source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and mirror specimen counts by status in a single query."""
    mirror = create_empty_mirror(spark)
    table = mirror.table("specimens")
    view = f"{mirror.name}_source_specimens"
    table.replace(read(spark, data_dir, "specimens_prev"))
    register_view(
        dataset.source(spark, data_dir), SourceTable(dataset.SCHEMA, "specimens"), view
    )
    return spark.sql(f"""
        SELECT status, count_if(at_source) AS source_rows, count_if(NOT at_source) AS mirror_rows
        FROM (SELECT status, true AS at_source FROM {view}
              UNION ALL
              SELECT status, false FROM {table.qualified_name})
        GROUP BY status
    """)


SOURCE_VIEW_SQL = """
SELECT coalesce(s.status, m.status) AS status,
       coalesce(s.n, 0) AS source_rows, coalesce(m.n, 0) AS mirror_rows
FROM (SELECT status, count(*) AS n FROM specimens GROUP BY status) s
FULL JOIN (SELECT status, count(*) AS n FROM specimens_prev GROUP BY status) m
  ON s.status IS NOT DISTINCT FROM m.status
"""


def metastore_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``instrument_runs``, then read it by table name from a separate Spark session."""
    mirror = create_empty_mirror(spark)
    mirror.table("instrument_runs").replace(read(spark, data_dir, "instrument_runs"))
    reader_session = spark.newSession()
    reader_session.conf.set(_TIME_ZONE_KEY, spark.conf.get(_TIME_ZONE_KEY))
    return read_by_name(reader_session, mirror.name, "instrument_runs")


METASTORE_TABLE_SCAN_SQL = "SELECT * FROM instrument_runs"


def partitioned_scan_string_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``readings`` partitioned by site code and read it back with the codes as strings."""
    readings = read(spark, data_dir, "readings")
    output_path = Scratch(spark).new_path()
    write_partitioned(readings, output_path, ["site_code"])
    return read_partitioned(spark, output_path, ["site_code"], schema=readings.schema)


PARTITIONED_SCAN_STRING_KEYS_SQL = """
SELECT * REPLACE (nullif(site_code, '') AS site_code) FROM readings
"""


def delete_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and truncate ``readings``, then report its columns and before/after row counts."""
    table = create_empty_mirror(spark).table("readings")
    table.replace(read(spark, data_dir, "readings"))
    before_df = table.read()
    table.delete_all()
    after_df = table.read()
    types_before = dict(before_df.dtypes)
    row_counts = (before_df.count(), after_df.count())
    return create_report_df(
        spark,
        [
            (name, position, types_before.get(name) == data_type, *row_counts)
            for position, (name, data_type) in enumerate(after_df.dtypes, 1)
        ],
        "column_name string, ordinal_position int, same_type boolean, "
        "rows_before bigint, rows_after bigint",
    )


DELETE_ALL_SQL = """
SELECT column_name, (row_number() OVER ())::INTEGER AS ordinal_position, true AS same_type,
       (SELECT count(*) FROM readings) AS rows_before, 0::BIGINT AS rows_after
FROM (DESCRIBE readings)
"""
