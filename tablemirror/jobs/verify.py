"""Reconcile all tables in a mirror against the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.errors import TableNotFoundError
from tablemirror.functions.rows import column
from tablemirror.jobs.mirror import DEFAULT_OPTIONS, RunOptions, WorkItem, discover
from tablemirror.operators.multiset import compare_checksums
from tablemirror.operators.schemas import has_same_columns
from tablemirror.session import run_in_parallel, create_report_df
from tablemirror.sources.base import Source
from tablemirror.tables.database import MAX_CONCURRENT_TABLES, Mirror
from tablemirror.tables.versions import compute_table_stats

EQUAL = "equal"
ROWS_DIFFER = "rows_differ"
COLUMNS_DIFFER = "columns_differ"
NOT_MIRRORED = "not_mirrored"
NOT_AT_SOURCE = "not_at_source"

_REPORT_SCHEMA = (
    "table_name string, verdict string, source_rows bigint, mirror_rows bigint"
)
_TOTAL_TYPE = "decimal(28,4)"
_TOTALS_SCHEMA = f"table_name string, row_count bigint, column_count int, null_cells bigint, total {_TOTAL_TYPE}"


def verify_mirror(
    source: Source, mirror: Mirror, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Report ``verdict``, ``source_rows`` and ``mirror_rows`` for every table on either side.

    Each side is scanned once to compute a checksum, which is cheap enough to do after every run.
    To see which rows differ, use :func:`~tablemirror.operators.multiset.find_differing_rows`.
    """

    def verify_table(item: WorkItem) -> tuple | None:
        table = mirror.table(item.target)
        try:
            with source.reading(item.table) as source_df:
                if not table.exists():
                    return item.target, NOT_MIRRORED, source_df.count(), None
                return item.target, *_compare_tables(source_df, table.read_as_source())
        except TableNotFoundError:
            return None

    items = discover(source, options.schema_like)
    results = list(
        filter(
            None,
            run_in_parallel(mirror.spark, verify_table, items, options.tables_at_once),
        )
    )
    for name in set(mirror.table_names()) - {row[0] for row in results}:
        results.append((name, NOT_AT_SOURCE, None, mirror.table(name).read().count()))
    return create_report_df(
        mirror.spark, sorted(results, key=lambda row: row[0]), _REPORT_SCHEMA
    )


def compute_control_totals(
    mirror: Mirror,
    amount_columns: Mapping[str, str],
    table_names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute control totals for reconciling ``table_names`` (default: all) with the source.

    ``row_count``, ``column_count`` and ``null_cells`` exclude audit columns. ``total`` is the exact
    sum, to four decimal places, of the column that ``amount_columns`` specifies for the table.
    """

    def compute_table_totals(name: str) -> tuple:
        table = mirror.table(name)
        df = table.read_as_source()
        version = table.current()
        stats = (
            compute_table_stats(df)
            if version.bookkeeping
            else table.versions.sizes(version)
        )
        total_df = (
            df.agg(F.sum(column(amount_columns[name])).cast(_TOTAL_TYPE))
            if name in amount_columns
            else None
        )
        return name, *stats.values(), total_df and total_df.first()[0]

    results = run_in_parallel(
        mirror.spark,
        compute_table_totals,
        table_names or mirror.table_names(),
        MAX_CONCURRENT_TABLES,
    )
    return create_report_df(mirror.spark, results, _TOTALS_SCHEMA)


def _compare_tables(source_df: DataFrame, mirror_df: DataFrame) -> tuple[str, int, int]:
    if not has_same_columns(source_df, mirror_df):
        return COLUMNS_DIFFER, source_df.count(), mirror_df.count()
    result = compare_checksums(source_df, mirror_df, F.lit("whole"), "part").first()
    if result is None:
        return EQUAL, 0, 0
    return (
        ROWS_DIFFER if result.differs else EQUAL,
        result.source_rows,
        result.mirror_rows,
    )
