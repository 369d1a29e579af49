"""Validate constraints that the source enforces but a mirror does not."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablemirror.functions.numbers import parse_plain_decimal
from tablemirror.functions.rows import any_of, column, columns
from tablemirror.operators.consolidate import latest_per_key
from tablemirror.operators.joins import salted_join

APPLIED = "applied"
SUPERSEDED = "superseded"


class ValidationResult(NamedTuple):
    """Rows accepted for loading, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``table.column`` to the unique column ``parent_table.parent_column``."""

    table: str
    column: str
    parent_table: str
    parent_column: str = "id"


def first_failed_check(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(
        *[F.when(failed, reason) for reason, failed in failure_conditions.items()]
    )


def validate_rows(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> ValidationResult:
    """Split rows into accepted and rejected, using the first failed check as the reason."""
    reason = first_failed_check(failure_conditions)
    rejected_df = df.filter(reason.isNotNull()).withColumn("reason", reason)
    return ValidationResult(df.filter(reason.isNull()), rejected_df)


def find_constraint_violations(
    df: DataFrame, catalog_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return ``id_cols``, ``column_name`` and ``violation`` for each constraint violation.

    ``catalog_df`` is the column catalog of one table. A violation is ``not_null`` or ``too_long``.
    The rules, at most one per column of ``df``, are combined into a filter on a single scan.
    """
    rules_df = catalog_df.filter(F.col("column_name").isin(df.columns))
    rules_df = rules_df.select(
        "column_name", "is_nullable", "character_maximum_length"
    ).distinct()
    checks: dict[tuple[str, str], Column] = {}
    for name, is_nullable, max_length in rules_df.collect():
        if is_nullable == "NO":
            checks[name, "not_null"] = column(name).isNull()
        if max_length is not None and isinstance(df.schema[name].dataType, StringType):
            checks[name, "too_long"] = F.length(column(name)) > max_length

    results = [
        F.when(failed, F.struct(*map(F.lit, label))) for label, failed in checks.items()
    ]
    violations = F.array(*results).cast(
        "array<struct<column_name:string,violation:string>>"
    )
    invalid_df = df.filter(any_of(checks.values()))
    return invalid_df.select(
        *columns(id_cols), F.inline(F.array_compact(violations))
    ).distinct()


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count."""

    def count_orphans(fk: ForeignKey) -> DataFrame:
        child_df = (
            tables[fk.table].select(column(fk.column).alias("missing_id")).dropna()
        )
        parent_df = tables[fk.parent_table].select(
            column(fk.parent_column).alias("missing_id")
        )
        counts_df = child_df.groupBy("missing_id").agg(F.count("*").alias("n_rows"))
        return counts_df.join(parent_df, "missing_id", "anti").select(
            F.lit(fk.table).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            "*",
        )

    return reduce(DataFrame.unionByName, map(count_orphans, foreign_keys))


def assess_corrections(
    corrections_df: DataFrame,
    target_df: DataFrame,
    key: str,
    target_col: str,
    text_col: str,
    sequence_col: str,
) -> DataFrame:
    """Validate and classify manual corrections to the decimal column ``target_col``.

    Each correction has a ``key``, the new value as a string in ``text_col``, and a unique sequence
    number in ``sequence_col``. For each key, the valid correction with the highest sequence number
    applies. ``target_df`` must have one row per key. Three columns are added: ``verdict``
    (``no_id``, ``unknown_id``, ``no_value``, ``bad_number``, ``superseded`` or ``applied``), and
    ``value_before`` and ``value_after``, the target value before and after all corrections.
    """
    trimmed_text = F.trim(column(text_col))
    parsed_value = parse_plain_decimal(
        trimmed_text, target_df.schema[target_col].dataType
    )
    valid_df = corrections_df.filter(parsed_value.isNotNull()).select(
        column(key), column(sequence_col).alias("_winner"), parsed_value.alias("_value")
    )
    outcomes_df = (
        target_df.select(column(key), column(target_col).alias("value_before"))
        .join(latest_per_key(valid_df, [key], ["_winner"]), [key], "left")
        .withColumns(
            {"value_after": F.coalesce("_value", "value_before"), "_known": F.lit(True)}
        )
    )
    verdict = first_failed_check(
        {
            "no_id": column(key).isNull(),
            "unknown_id": F.col("_known").isNull(),
            "no_value": trimmed_text.isNull() | (trimmed_text == ""),
            "bad_number": parsed_value.isNull(),
            SUPERSEDED: column(sequence_col) < F.col("_winner"),
            APPLIED: F.lit(True),
        }
    )
    return salted_join(corrections_df, outcomes_df, [key]).select(
        *columns(corrections_df.columns),
        verdict.alias("verdict"),
        "value_before",
        "value_after",
    )
