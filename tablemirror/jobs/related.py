"""Jobs that traverse foreign keys, which are defined in the source but not in the mirror.

Traversal starts from a self-referencing root table with the columns ``id`` and ``parent_id``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import column, columns
from tablemirror.jobs.loads import rewrite_partitions
from tablemirror.operators.hierarchy import find_ancestors, find_descendants
from tablemirror.operators.joins import JoinType, distinct_keys, salted_join
from tablemirror.operators.validation import ForeignKey
from tablemirror.storage import Scratch
from tablemirror.tables.database import Mirror
from tablemirror.tables.table import MirrorTable


def copy_subset(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    root_table: str,
    is_selected: Column,
    mirror: Mirror,
    scratch: Scratch,
) -> DataFrame:
    """Mirror selected ``root_table`` rows and their ancestors; return their ``id`` and ``hops``.

    Rows in the other ``tables`` are copied if they reference, or are referenced by, these rows.
    """
    subset_ids = scratch.save(find_ancestors(tables[root_table], is_selected, scratch))
    subset = {
        root_table: _filter_by_foreign_key(tables[root_table], "id", subset_ids, "semi")
    }
    for (parent_table, parent_col), fk_cols in _get_parent_references(
        tables, foreign_keys, root_table
    ).items():
        referenced_ids = subset[root_table].select(
            F.explode(F.array(*columns(fk_cols))).alias("id")
        )
        subset[parent_table] = _filter_by_foreign_key(
            tables[parent_table], parent_col, referenced_ids.distinct(), "semi"
        )
    for fk in _get_dependent_foreign_keys(tables, foreign_keys, root_table):
        dependent_rows = subset.get(fk.table, tables[fk.table])
        subset[fk.table] = _filter_by_foreign_key(
            dependent_rows, fk.column, subset_ids, "semi"
        )
    mirror.replace_tables(subset)
    return subset_ids


def cascade_delete(
    mirror: Mirror,
    foreign_keys: Sequence[ForeignKey],
    root_table: str,
    start_ids: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Delete the ``root_table`` rows in ``start_ids``, their descendants and all dependent rows.

    Returns the ``id`` and ``hops`` of the rows deleted from ``root_table``. All tables are written
    before any is published, and the root table is published last, so a retry completes an
    interrupted run. Only partitions containing deleted rows are rewritten. Earlier versions still
    contain the deleted rows until they are expired and their files are removed.
    """
    tables = {name: mirror.table(name).read() for name in mirror.table_names()}
    start_nodes = distinct_keys(start_ids, ["id"]).withColumn("is_start", F.lit(True))
    edges = scratch.save(
        tables[root_table].select("id", "parent_id").join(start_nodes, "id", "left")
    )
    ids_to_delete = scratch.save(find_descendants(edges, F.col("is_start"), scratch))

    join_keys_by_table = defaultdict(list)
    for fk in _get_dependent_foreign_keys(tables, foreign_keys, root_table):
        join_keys_by_table[fk.table].append(fk.column)
    join_keys_by_table[root_table] = ["id"]

    def delete_from(table: MirrorTable) -> None:
        def drop_deleted_rows(df: DataFrame) -> DataFrame:
            for join_key in join_keys_by_table[table.name]:
                df = _filter_by_foreign_key(df, join_key, ids_to_delete, "anti")
            return df

        rows_to_delete = [
            _filter_by_foreign_key(table.read(), join_key, ids_to_delete, "semi")
            for join_key in join_keys_by_table[table.name]
        ]
        rewrite_partitions(
            table, reduce(DataFrame.union, rows_to_delete), drop_deleted_rows
        )

    mirror.change_tables(join_keys_by_table, delete_from)
    return ids_to_delete


def count_dependents(
    ids: DataFrame, dependent_rows: DataFrame, fk_col: str, count_col: str
) -> DataFrame:
    """Add ``count_col`` to ``ids``, counting the rows that reference each ``id`` via ``fk_col``."""
    counts = dependent_rows.groupBy(column(fk_col).alias("id")).agg(
        F.count("*").alias(count_col)
    )
    return ids.join(counts, "id", "left").fillna(0, [count_col])


def _get_parent_references(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey], root_table: str
) -> dict[tuple[str, str], list[str]]:
    """Group the root table's foreign key columns by the other table and column they reference."""
    fk_cols_by_parent = defaultdict(list)
    for fk in foreign_keys:
        if fk.table == root_table and fk.parent_table in tables.keys() - {root_table}:
            fk_cols_by_parent[fk.parent_table, fk.parent_column].append(fk.column)
    return fk_cols_by_parent


def _get_dependent_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey], root_table: str
) -> list[ForeignKey]:
    """Return the foreign keys in the other ``tables`` that reference ``root_table``."""
    other_tables = tables.keys() - {root_table}
    return [
        fk
        for fk in foreign_keys
        if fk.parent_table == root_table and fk.table in other_tables
    ]


def _filter_by_foreign_key(
    df: DataFrame, join_key: str, ids: DataFrame, how: JoinType
) -> DataFrame:
    """Keep rows whose ``join_key`` is (``semi``) or is not (``anti``) among the unique ``ids``."""
    return salted_join(df, ids.select(F.col("id").alias(join_key)), [join_key], how)
