"""Skew-resistant ordered windows that spread each hot key across multiple tasks.

A hot key is range-partitioned into slices by its sort column, and window functions run within each
slice. Values needed from other slices, such as the last preceding value, come from a summary with
one row per slice. All other keys have a single slice and need no summary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablemirror.functions.rows import column, columns
from tablemirror.operators.joins import lookup_join
from tablemirror.session import get_shuffle_partitions
from tablemirror.storage import Scratch

MIN_ROWS_PER_SLICE = 100_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20

_SLICE = "_slice"


@dataclass(frozen=True)
class CrossSliceAggregate:
    """An aggregate over the other slices of the same key.

    ``summary`` aggregates one slice. ``combine`` aggregates the summaries of all preceding slices,
    or of all following ones if ``from_later`` is set. An empty slice has a null summary.
    """

    summary: Column
    combine: Callable[[str], Column]
    from_later: bool = False


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for a table's hot keys. Create instances with :meth:`plan`."""

    keys: Sequence[str]
    order: str
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        scratch: Scratch,
        min_rows: int = MIN_ROWS_PER_SLICE,
    ) -> SlicePlan:
        """Choose slice boundaries from a sample. Sampling affects load balance, not the result.

        The sample size and boundary count are bounded by the number of shuffle partitions,
        regardless of table size, so the boundaries and slice summaries can be broadcast. The
        boundaries are materialized because a retried task must use the same ones.
        """
        row_count = df.count()
        target_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        rows_per_slice = max(min_rows, row_count // target_slices)
        if row_count <= rows_per_slice:
            return cls(keys, order_col)

        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = df.select(*columns([*keys, order_col])).sample(
            step / rows_per_slice, seed=0
        )
        sorted_values = F.sort_array(F.collect_list(column(order_col)))
        boundaries = F.filter(
            sorted_values, lambda _, index: (index > 0) & (index % step == 0)
        )
        candidates_df = sample_df.groupBy(*columns(keys)).agg(boundaries.alias("_cuts"))
        boundaries_df, metrics = scratch.save_measured(
            candidates_df.filter(F.size("_cuts") > 0), most=F.max(F.size("_cuts"))
        )
        return (
            cls(keys, order_col, boundaries_df, metrics["most"])
            if metrics["most"]
            else cls(keys, order_col)
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window, partitioned by key and slice."""
        return Window.partitionBy(*columns(self.keys), _SLICE).orderBy(
            column(self.order)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number, which is null for keys that are not split."""
        if self.cuts is None:
            return df.withColumn(_SLICE, F.lit(None).cast("int"))
        df = lookup_join(df, F.broadcast(self.cuts), self.keys, nulls_match=True)
        df = df.withColumn(_SLICE, F.when(F.col("_cuts").isNotNull(), 0))
        # Binary search for the number of boundaries at or before the row.
        for bit in reversed(range(self.most_cuts.bit_length())):
            probe = F.col(_SLICE) + (1 << bit)
            is_at_or_after = F.try_element_at("_cuts", probe) <= column(self.order)
            df = df.withColumn(
                _SLICE, F.when(is_at_or_after, probe).otherwise(F.col(_SLICE))
            )
        return df.drop("_cuts")

    def carry(
        self, df: DataFrame, source_df: DataFrame, **aggregates: CrossSliceAggregate
    ) -> DataFrame:
        """Add one column to ``df`` per aggregate, computed over the other slices of ``source_df``.

        The columns are null where there is no other slice.
        """
        if self.cuts is None:
            return df.withColumns({name: F.lit(None) for name in aggregates})
        asc_window = Window.partitionBy(*columns(self.keys)).orderBy(_SLICE)
        desc_window = Window.partitionBy(*columns(self.keys)).orderBy(F.desc(_SLICE))

        def combine_summaries(name: str, agg: CrossSliceAggregate) -> Column:
            window = desc_window if agg.from_later else asc_window
            return agg.combine(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        summaries_df = (
            source_df.filter(F.col(_SLICE).isNotNull())
            .groupBy(*columns(self.keys), _SLICE)
            .agg(*[agg.summary.alias(name) for name, agg in aggregates.items()])
        )
        join_keys = [*self.keys, _SLICE]
        slice_numbers = F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias(_SLICE)
        slices_df = self.cuts.select(*columns(self.keys), slice_numbers)
        lookup_df = lookup_join(
            slices_df, summaries_df, join_keys, nulls_match=True
        ).withColumns(
            {name: combine_summaries(name, agg) for name, agg in aggregates.items()}
        )
        return lookup_join(df, F.broadcast(lookup_df), join_keys, nulls_match=True)
