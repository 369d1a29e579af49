"""Test validity periods and as-of joins against plain Python, with and without hot key slicing."""

import random
from itertools import groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from tablemirror.operators.slices import SlicePlan
from tablemirror.operators.temporal import ChangeLog, as_of_join, build_validity_periods
from tests.support import to_multiset, make_df

CHANGE_SCHEMA = "id int, at int, number int, state string"
KEYS = [None, 0, 0, 0, 0, 0, 0, 1, 1, 1, 2, 3]
SLICE_SIZES = [1, 40, 1_000_000]


def random_changes(seed):
    """Generate a change log where key 0 changes often and key 1 keeps one state across slices."""
    rng = random.Random(seed)
    changes = []
    for sequence_number in range(900):
        key = rng.choice(KEYS)
        timestamp = rng.choice([None, *range(400)])
        state = (
            str((timestamp or 0) // 300)
            if key == 1
            else rng.choice([None, "a", "a", "a", "b"])
        )
        changes.append((key, timestamp, sequence_number, state))
    return changes + changes[:50]


def reference_states(changes):
    valid_changes = sorted(row for row in changes if None not in row[:2])
    return list({row[:2]: row for row in valid_changes}.values())


@pytest.mark.parametrize("slice_size", SLICE_SIZES)
def test_validity_periods(spark, scratch, slice_size):
    changes = random_changes(slice_size)
    expected = []
    for key, states in groupby(reference_states(changes), lambda row: row[0]):
        period_starts = [next(run) for _, run in groupby(states, lambda row: row[3])]
        for period_number, (row, next_row) in enumerate(
            zip_longest(period_starts, period_starts[1:]), 1
        ):
            expected.append(
                (key, period_number, row[3], row[1], next_row and next_row[1])
            )

    change_log = ChangeLog(
        make_df(spark, CHANGE_SCHEMA, *changes), ["id"], "at", ["number"]
    )
    periods_df = build_validity_periods(change_log, ["state"], scratch, slice_size)
    assert to_multiset(periods_df) == to_multiset(expected)


@pytest.mark.parametrize("slice_size", SLICE_SIZES)
def test_as_of_join(spark, scratch, slice_size):
    changes = [row for row in random_changes(slice_size) if row[0] != 1 or row[2] < 20]
    rng = random.Random(0)
    events = [
        (rng.choice([*KEYS, 9]), rng.choice([None, *range(-9, 410)]))
        for _ in range(900)
    ]
    events += [(0, 200)] * 400 + [(None, None)] * 200
    states = reference_states(changes)
    expected = []
    for key, event_time in events:
        matches = [
            row[1:]
            for row in states
            if event_time is not None and row[0] == key and row[1] <= event_time
        ]
        expected.append((key, event_time, *(matches[-1] if matches else [None] * 3)))

    change_log = ChangeLog(
        make_df(spark, CHANGE_SCHEMA, *changes), ["id"], "at", ["number"]
    )
    events_df = make_df(spark, "id int, seen int", *events).repartition(7)
    assert to_multiset(
        as_of_join(events_df, "seen", change_log, scratch, slice_size)
    ) == to_multiset(expected)


def test_only_hot_keys_are_split_into_ordered_balanced_slices(spark, scratch):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 5_000).alias("key"),
        F.col("id").alias("at"),
    )
    sliced_df = SlicePlan.plan(df, ["key"], "at", scratch, min_rows=1).assign(df)
    assert sliced_df.filter("key IS NOT NULL AND _slice IS NOT NULL").isEmpty()
    slice_stats_df = (
        sliced_df.filter("key IS NULL")
        .groupBy("_slice")
        .agg(F.min("at"), F.max("at"), F.count("*"))
    )
    _, start_times, end_times, sizes = zip(
        *sorted(slice_stats_df.collect()), strict=True
    )
    assert all(
        end < next_start
        for end, next_start in zip(end_times, start_times[1:], strict=False)
    )
    assert sum(sizes) == 30_000 and max(sizes) < 6_000
