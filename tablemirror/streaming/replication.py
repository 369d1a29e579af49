"""Change data capture (CDC): replicate related tables from the source's transaction journal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemirror.functions.rows import any_null, column, columns
from tablemirror.jobs.loads import merge_into
from tablemirror.operators.consolidate import latest_per_key
from tablemirror.session import run_in_parallel
from tablemirror.storage import Scratch
from tablemirror.streaming.sinks import start_stream, get_stream_id, compact_if_due
from tablemirror.tables.database import MAX_CONCURRENT_TABLES, Mirror

COMMIT_ORDER = ("committed_at", "txn_id", "entry_no")
DELETE = "delete"


@dataclass(frozen=True)
class JournalledTable:
    """A table replicated from the journal. A table without ``keys`` is append-only.

    :param journal_names: maps table column names to journal column names, where they differ.
    """

    name: str
    keys: Sequence[str] = ()
    journal_names: Mapping[str, str] = field(default_factory=dict)

    def in_journal(self, column_name: str) -> str:
        """Map a table column name to its name in the journal."""
        return self.journal_names.get(column_name, column_name)

    def row_key(self) -> Column:
        """Return an entry's row key as JSON; null for other tables or if any key column is null."""
        keys = [self.in_journal(name) for name in self.keys] or ["entry_no"]
        is_valid = (F.col("table_name") == self.name) & ~any_null(keys)
        return F.when(is_valid, F.to_json(F.struct(*columns(keys))))


def get_latest_committed_writes(
    entries_df: DataFrame, transactions_df: DataFrame, tables: Sequence[JournalledTable]
) -> DataFrame:
    """Return the latest committed entry for each row key in a stream of journal entries.

    Entries are deduplicated, and included only if their transaction has a ``committed_at``. There
    is no watermark, so the state retains every ``entry_no`` and the latest entry for every row key.
    """
    commits_df = transactions_df.filter(F.col("committed_at").isNotNull()).select(
        "txn_id", "committed_at"
    )
    keyed_df = entries_df.withColumn(
        "_row", F.coalesce(*[table.row_key() for table in tables])
    )
    committed_df = keyed_df.filter(F.col("_row").isNotNull()).join(commits_df, "txn_id")
    deduplicated_df = committed_df.dropDuplicates(["entry_no"])
    return latest_per_key(deduplicated_df, ["table_name", "_row"], COMMIT_ORDER)


def replicate_journal(
    entries_df: DataFrame,
    transactions_df: DataFrame,
    mirror: Mirror,
    tables: Sequence[JournalledTable],
    stream_name: str = "journal",
) -> StreamingQuery:
    """Apply :func:`get_latest_committed_writes` to existing mirror tables, in any arrival order.

    Each run processes the available data and stops, so the next run rereads ``transactions_df``.
    An entry must not arrive before its transaction has ended. Each table publishes a micro-batch
    together with its batch ID, so a restart updates only the tables an interrupted run missed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_table(table_spec: JournalledTable) -> None:
            table = mirror.table(table_spec.name).for_increment(
                get_stream_id(mirror, stream_name), batch_id
            )
            if table is None or table_spec.name not in metrics["tables"]:
                return
            target_columns = table.read_as_source().columns
            select_exprs = [
                column(table_spec.in_journal(name)).alias(name)
                for name in target_columns
            ]
            table_writes_df = writes_df.filter(F.col("table_name") == table_spec.name)
            if table_spec.keys:
                changes_df = table_writes_df.select(
                    *select_exprs, (F.col("op") == DELETE).alias("_deletes")
                )
                is_delete = F.col("_deletes")
                merge_into(
                    table,
                    changes_df,
                    table_spec.keys,
                    delete_when=is_delete,
                    unique_source=True,
                )
            else:
                table.append(table_writes_df.select(*select_exprs))

        with Scratch(mirror.spark) as scratch:
            writes_df, metrics = scratch.save_measured(
                batch_df, tables=F.collect_set("table_name")
            )
            run_in_parallel(mirror.spark, update_table, tables, MAX_CONCURRENT_TABLES)
        for table_spec in tables:
            compact_if_due(mirror.table(table_spec.name), batch_id)

    writer = get_latest_committed_writes(
        entries_df, transactions_df, tables
    ).writeStream.outputMode("update")
    return start_stream(
        writer.foreachBatch(process_batch), mirror, stream_name, every=None
    )
