"""SCD Type 2 history and as-of joins over change logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.functions.rows import (
    any_null,
    column,
    columns,
    to_canonical_string,
    row_struct,
)
from tablemirror.operators.consolidate import latest_per_key
from tablemirror.operators.slices import (
    MIN_ROWS_PER_SLICE,
    CrossSliceAggregate,
    SlicePlan,
)
from tablemirror.storage import Scratch


@dataclass(frozen=True)
class ChangeLog:
    """Unordered change ``records``, each holding a key's state effective from ``time``."""

    records: DataFrame
    keys: Sequence[str]
    time: str
    tie_break: Sequence[str]

    def states(self) -> DataFrame:
        """Deduplicate by key and time, keeping the record with the highest ``tie_break``.

        Records with a null key or time cannot be placed in a history and are dropped.
        """
        dedup_keys = [*self.keys, self.time]
        return latest_per_key(
            self.records.filter(~any_null(dedup_keys)), dedup_keys, self.tie_break
        )


def build_validity_periods(
    changes: ChangeLog,
    tracked_cols: Sequence[str],
    scratch: Scratch,
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
) -> DataFrame:
    """Return one row per version of each key, with ``version_no``, ``valid_from`` and ``valid_to``.

    A new version starts when a state differs from the previous one in any of ``tracked_cols``. The
    current version has a null ``valid_to``.
    """
    keys = changes.keys
    change_time = column(changes.time)
    slices = SlicePlan.plan(
        changes.records, keys, changes.time, scratch, min_rows_per_slice
    )
    states_df = changes.states().select(
        *columns(keys), change_time, row_struct(tracked_cols).alias("_state")
    )
    states_df = slices.assign(states_df)

    previous_state = F.coalesce(F.lag("_state").over(slices.window), "_state_before")
    version_starts_df = (
        slices.carry(
            states_df, states_df, _state_before=_last_state_aggregate(changes.time)
        )
        .withColumn("_opens", ~F.col("_state").eqNullSafe(previous_state))
        .filter("_opens")
    )

    versions_df = slices.carry(
        version_starts_df,
        version_starts_df,
        _versions_before=CrossSliceAggregate(F.count("*"), F.sum),
        _next_opening=CrossSliceAggregate(F.min(change_time), F.min, from_later=True),
    )
    version_no = F.row_number().over(slices.window) + F.coalesce(
        "_versions_before", F.lit(0)
    )
    return versions_df.select(
        *columns(keys),
        version_no.cast("int").alias("version_no"),
        "_state.*",
        change_time.alias("valid_from"),
        F.coalesce(F.lead(change_time).over(slices.window), "_next_opening").alias(
            "valid_to"
        ),
    )


def as_of_join(
    events_df: DataFrame,
    event_time_col: str,
    changes: ChangeLog,
    scratch: Scratch,
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time.

    Unmatched events get nulls. Both sides are sorted into one timeline per key, so an event never
    matches more than one state. Events with a null key or time, and those before the earliest
    state in the change log, skip the shuffle.
    """
    time_type = changes.records.schema[changes.time].dataType
    [min_time] = changes.records.agg(
        to_canonical_string(F.min(column(changes.time)), time_type)
    ).first()
    is_in_range = min_time is not None and column(event_time_col) >= F.lit(
        min_time
    ).cast(time_type)
    may_match = ~any_null([*changes.keys, event_time_col]) & is_in_range
    candidates_df = events_df.filter(may_match)
    joined_df = _join_via_timeline(
        candidates_df, event_time_col, changes, scratch, min_rows_per_slice
    )
    return joined_df.unionByName(events_df.filter(~may_match), allowMissingColumns=True)


def _join_via_timeline(
    events_df: DataFrame,
    event_time_col: str,
    changes: ChangeLog,
    scratch: Scratch,
    min_rows: int,
) -> DataFrame:
    # A state sorts before events with the same timestamp. Ties between events are broken by input
    # partition ID, so that even a large run of identical events can be split into slices.
    state_sort_key = F.struct(
        column(changes.time).alias("time"), F.lit(-1).alias("tie")
    )
    event_sort_key = F.struct(
        column(event_time_col).alias("time"), F.spark_partition_id().alias("tie")
    )
    keys = changes.keys

    def to_timeline_rows(df: DataFrame) -> DataFrame:
        state = row_struct(name for name in df.columns if name not in keys)
        return df.select(
            *columns(keys), state_sort_key.alias("_place"), state.alias("_state")
        )

    def union_with_events(states_df: DataFrame) -> DataFrame:
        timeline_events_df = events_df.withColumn("_place", event_sort_key)
        return timeline_events_df.unionByName(states_df, allowMissingColumns=True)

    # Plan the slices on the raw records, which can be counted and sampled without a shuffle.
    raw_timeline_df = union_with_events(to_timeline_rows(changes.records))
    slices = SlicePlan.plan(raw_timeline_df, keys, "_place", scratch, min_rows)
    states_df = to_timeline_rows(changes.states())
    timeline_df = slices.assign(union_with_events(states_df))

    running_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_state = F.coalesce(
        F.last("_state", ignorenulls=True).over(running_window), "_state_before"
    )
    return (
        slices.carry(
            timeline_df,
            slices.assign(states_df),
            _state_before=_last_state_aggregate("_place"),
        )
        .withColumn("_valid", latest_state)
        .filter(F.col("_state").isNull())
        .select(*columns(events_df.columns), "_valid.*")
    )


def _last_state_aggregate(order_col: str) -> CrossSliceAggregate:
    """Build an aggregate for the state in effect at the start of a slice."""
    return CrossSliceAggregate(
        F.max_by("_state", column(order_col)),
        lambda name: F.last(name, ignorenulls=True),
    )
