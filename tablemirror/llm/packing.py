"""Pack token chunks into sequences using non-negative least squares (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its cost does not grow with the
corpus. It specifies how many times to repeat each combination of lengths. Spark then ranks the
chunks of each length and assigns them to the plan's slots for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.errors import ConfigurationError
from tablemirror.llm.tokens import ID_BYTES, WINDOW
from tablemirror.session import create_report_df, get_shuffle_partitions
from tablemirror.storage import Scratch

MAX_PACKING_DEPTH = 3
LENGTH_GRANULARITY = 8

_SALT_BUCKETS_PER_PARTITION = 8


class PackingPattern(NamedTuple):
    """A sequence layout with ``sizes[size]`` chunks of each size, used ``repeats`` times."""

    sizes: Counter
    repeats: int


def pack(
    chunks: DataFrame,
    window: int = WINDOW,
    unit: int = LENGTH_GRANULARITY,
    max_depth: int = MAX_PACKING_DEPTH,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0, hold at most ``window`` tokens and have no gaps. Every row,
    including duplicates, is assigned exactly once. Existing ``sequence_id`` and ``offset`` columns
    are overwritten and other columns are preserved. A null length, or one outside 1 to ``window``,
    raises ``ConfigurationError``.

    :param unit: lengths are rounded up to a multiple of this for planning, which keeps the least
        squares problem small and costs about ``unit / 2`` tokens of padding per chunk.
    :param max_depth: maximum chunks per combination. Greedily packed sequences may have more.
    """
    if window % unit:
        raise ConfigurationError("the window must be a multiple of the unit")
    spark = chunks.sparkSession
    row_structs = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    saved = Scratch(spark).save(
        row_structs.withColumn("piece", F.monotonically_increasing_id())
    )
    chunk_sizes = saved.select(
        "piece", "length", F.ceil(F.col("length") / unit).alias("size")
    )
    sizes = chunk_sizes.select(
        F.when(F.col("length").between(1, window), F.col("size")).alias("size")
    )
    histogram = Counter(dict(sizes.groupBy("size").count().collect()))
    if None in histogram:
        raise ConfigurationError(f"every piece must have 1 to {window} tokens")

    # Safe to broadcast: the plan has a few rows per size, regardless of the number of chunks.
    schema = "size long, first_rank long, end_rank long, first_sequence long, per_sequence long"
    placements = create_report_df(
        spark,
        _iter_placements(plan_packing(histogram, window // unit, max_depth)),
        schema,
    )
    rank = F.col("rank")
    first_rank = F.col("first_rank")
    assigned = (
        _rank_within_size(chunk_sizes, histogram)
        .join(F.broadcast(placements), "size")
        .filter((rank >= first_rank) & (rank < F.col("end_rank")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece")
    offset = F.sum("length").over(window_spec) - F.col("length")
    layout = assigned.select("piece", "sequence_id", offset.alias("offset"))
    return (
        saved.select("piece", "row")
        .join(layout, "piece")
        .select("row.*", *layout.columns[1:])
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, padded ``ids`` and chunk ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids))
    padded = F.rpad(ids, window * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little")))
    offsets = F.col("pieces.offset").alias("offsets")
    return grouped.select("sequence_id", padded.alias("ids"), offsets)


def plan_packing(
    histogram: Counter, capacity: int, max_depth: int = MAX_PACKING_DEPTH
) -> list[PackingPattern]:
    """Return patterns that together hold exactly ``histogram[size]`` chunks of each size."""
    combinations = list(_iter_exact_fits(histogram, capacity, max_depth))
    packing_matrix = np.zeros((capacity + 1, len(combinations)))
    for column, sizes in enumerate(combinations):
        packing_matrix[list(sizes), column] = list(sizes.values())
    target_counts = np.array([histogram[size] for size in range(capacity + 1)], float)
    solution = nonnegative_least_squares(packing_matrix, target_counts)

    remaining, plan = +histogram, []

    def add_pattern(sizes: Counter, max_repeats: float) -> None:
        repeats = min(
            max_repeats, *(remaining[size] // count for size, count in sizes.items())
        )
        if repeats:
            plan.append(PackingPattern(sizes, repeats))
            remaining.subtract({size: count * repeats for size, count in sizes.items()})

    for column in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        add_pattern(combinations[column], round(solution[column]))
    while +remaining:
        add_pattern(_fill_largest_first(+remaining, capacity), np.inf)
    return plan


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||`` (Lawson-Hanson)."""
    solution = np.zeros(matrix.shape[1])
    tolerance = 1e-7 * np.abs(target).max(initial=1)
    for _ in range(min(3 * len(solution), 10 * len(target))):
        gradient = np.where(solution > 0, 0, (target - matrix @ solution) @ matrix)
        if gradient.max() <= tolerance:
            break
        free_indices = np.append(np.flatnonzero(solution), gradient.argmax())
        while len(free_indices):
            columns = matrix[:, free_indices]
            # A small ridge term keeps this solvable if rounding admits a linearly dependent column.
            gram = columns.T @ columns + 1e-13 * np.eye(len(free_indices))
            trial = np.linalg.solve(gram, target @ columns)
            if trial.min() >= 0:
                solution[free_indices] = trial
                break
            # Step towards the trial until a variable reaches zero, then drop it from the free set.
            current = solution[free_indices]
            is_negative = trial < 0
            updated = current + (trial - current) * np.min(
                current[is_negative] / (current - trial)[is_negative]
            )
            solution[free_indices] = np.where(updated > 1e-3 * tolerance, updated, 0)
            free_indices = np.flatnonzero(solution)
    return solution


def _iter_exact_fits(
    histogram: Counter, capacity: int, max_depth: int
) -> Iterator[Counter]:
    """Yield combinations of up to ``max_depth`` observed sizes that sum to exactly ``capacity``."""
    for count in range(max_depth):
        for smaller in combinations_with_replacement(sorted(+histogram), count):
            largest = capacity - sum(smaller)
            if histogram[largest] and largest >= max(smaller, default=0):
                yield Counter([*smaller, largest])


def _fill_largest_first(remaining: Counter, capacity: int) -> Counter:
    sizes = Counter()
    for size in sorted(remaining, reverse=True):
        sizes[size] = min(remaining[size], capacity // size)
        capacity -= size * sizes[size]
    return +sizes


def _iter_placements(
    plan: list[PackingPattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the rank range, first sequence id and chunks per sequence for each pattern and size."""
    next_rank, first_sequence = Counter(), 0
    for sizes, repeats in plan:
        for size, count in sizes.items():
            yield size, next_rank[size], next_rank[
                size
            ] + count * repeats, first_sequence, count
            next_rank[size] += count * repeats
        first_sequence += repeats


def _rank_within_size(chunk_sizes: DataFrame, histogram: Counter) -> DataFrame:
    """Assign each chunk a zero-based ``rank`` among the chunks of the same size.

    Sizes can be heavily skewed, so each is salted in proportion to its count. There are a few salt
    buckets per shuffle partition plus at most one per size, regardless of the number of chunks.
    """
    spark = chunk_sizes.sparkSession
    rows_per_salt = (
        histogram.total()
        // (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    counts = np.array(
        [histogram[size] for size in range(max(histogram, default=0) + 1)]
    )
    n_salts = F.lit(counts // rows_per_salt + 1)[F.col("size").cast("int")]
    salted = chunk_sizes.withColumn("lane", F.pmod(F.xxhash64("piece"), n_salts))

    next_rank, offset_rows = Counter(), []
    for size, salt, count in sorted(salted.groupBy("size", "lane").count().collect()):
        offset_rows.append((size, salt, next_rank[size]))
        next_rank[size] += count
    offsets = F.broadcast(
        create_report_df(spark, offset_rows, "size long, lane long, before long")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("size", "lane").orderBy("piece")) - 1
    )
    rank = (F.col("before") + local_rank).alias("rank")
    return salted.join(offsets, ["size", "lane"]).select(*chunk_sizes.columns, rank)
