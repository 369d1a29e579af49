"""Table partitioning schemes, which limit rewrites to the affected partitions."""

from __future__ import annotations

import math
from calendar import monthrange
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tablemirror.errors import ConfigurationError
from tablemirror.functions.rows import any_of, column, null_safe_isin, quote
from tablemirror.functions.times import month_start

ROWS_PER_RANGE = 5_000_000
MIN_RANGES = 8
MAX_RANGES = 4_096

_INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)
# TimestampType is excluded because its date depends on the session time zone.
_TIMEZONE_NAIVE_TYPES = (DateType, TimestampNTZType)
_SUPPORTED_TYPES = {
    "value": (*_INTEGER_TYPES, BooleanType, DateType),
    "text": (StringType,),
    "day": _TIMEZONE_NAIVE_TYPES,
    "month": _TIMEZONE_NAIVE_TYPES,
    "range": _INTEGER_TYPES,
}


@dataclass(frozen=True)
class Layout:
    """Partition spec: one partition per value, text, day, month or range of ``column``, plus null.

    Derived partition columns are hidden from readers.

    :param cuts: the inclusive lower bound of each range except the first.
    """

    column: str
    kind: Literal["value", "text", "day", "month", "range"] = "value"
    cuts: Sequence[int] = ()

    @classmethod
    def by_value(cls, df: DataFrame, column_name: str) -> Layout:
        """Create a layout with one partition per value of a low-cardinality column."""
        is_string = isinstance(df.schema[column_name].dataType, StringType)
        return cls(column_name, "text" if is_string else "value")

    @classmethod
    def by_ranges(
        cls, df: DataFrame, column_name: str, rows_per_range: int = ROWS_PER_RANGE
    ) -> Layout:
        """Create a layout of integer ranges with similar row counts, even if the values have gaps."""
        num_ranges = min(
            max(math.ceil(df.count() / rows_per_range), MIN_RANGES), MAX_RANGES
        )
        return cls(column_name, "range").cut_last_range(df, num_ranges)

    def cut_last_range(self, df: DataFrame, num_ranges: int) -> Layout:
        """Split the unbounded last range, whose rows are ``df``. Other ranges keep their indexes."""
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        [boundaries] = df.agg(
            F.percentile_approx(column(self.column), quantiles, 10 * num_ranges)
        ).first()
        return replace(self, cuts=tuple(sorted({*self.cuts, *(boundaries or ())})))

    @property
    def name(self) -> str:
        """The name of the physical partition column."""
        return self.column if self.kind == "value" else f"{self.column}__{self.kind}"

    def fits(self, schema: StructType) -> bool:
        """Return whether this layout is compatible with ``schema``."""
        if self.column not in schema.names or (len(schema) == 1 and self.restored()):
            return False
        return isinstance(schema[self.column].dataType, _SUPPORTED_TYPES[self.kind])

    def partition(self) -> Column:
        """Return a row's logical partition: its value, date, month start or range index."""
        value = column(self.column)
        if self.kind == "range":
            return F.when(
                value.isNotNull(), F.expr(self._range_number(0, len(self.cuts)))
            )
        if self.kind == "month":
            return month_start(value)
        return value.cast("date") if self.kind == "day" else value

    def covers(self, partitions: Collection[Any]) -> Column:
        """Build a predicate for the rows in ``partitions`` that can be pushed down to a source."""
        if self.kind in ("value", "text"):
            return null_safe_isin(self.column, partitions)
        intervals: list[list] = []
        for start, end in map(self._span, sorted(set(partitions) - {None})):
            if intervals and intervals[-1][1] == start:
                intervals[-1][1] = end
            else:
                intervals.append([start, end])
        value = column(self.column)
        predicates = [
            (value.isNotNull() if start is None else value >= F.lit(start))
            & (value.isNotNull() if end is None else value < F.lit(end))
            for start, end in intervals
        ]
        return any_of(
            [*predicates, value.isNull()] if None in partitions else predicates
        )

    def stored(self) -> Column:
        """Return a row's physical partition value, as used in the folder name."""
        # Spark writes empty strings to the null partition. The prefix keeps the two distinct.
        return (
            F.concat(F.lit("v"), self.partition())
            if self.kind == "text"
            else self.partition()
        )

    def folder_text(self, partition: Any) -> str | None:
        """Format a partition value as it appears in the folder name."""
        if partition is None:
            return None
        return f"v{partition}" if self.kind == "text" else str(partition).lower()

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Add the physical partition column to ``df``, dropping the original for text layouts."""
        if not self.fits(df.schema):
            raise ConfigurationError(
                f"cannot partition by the {self.kind} of {self.column!r}"
            )
        stored_df = df.withColumn(self.name, self.stored())
        return stored_df.drop(self.column) if self.kind == "text" else stored_df

    def restored(self) -> str | None:
        """Return SQL to restore ``column`` from the partition value, or None if the files store it."""
        expressions = {
            "value": quote(self.name),
            "text": f"substring({quote(self.name)}, 2)",
        }
        return expressions.get(self.kind)

    def _span(self, partition: Any) -> tuple[Any, Any]:
        if self.kind == "range":
            boundaries = [None, *self.cuts, None]
            return boundaries[partition], boundaries[partition + 1]
        days = (
            monthrange(partition.year, partition.month)[1]
            if self.kind == "month"
            else 1
        )
        # Databases use the maximum date as a sentinel for "never"; its partition has no upper bound.
        contains_max_date = (date.max - partition).days < days
        return partition, None if contains_max_date else partition + timedelta(days)

    def _range_number(self, low: int, high: int) -> str:
        """Build SQL that finds a row's range index from ``low`` to ``high`` by binary search."""
        if low == high:
            return str(low)
        middle = (low + high) // 2
        branches = (
            f"{self._range_number(low, middle)}, {self._range_number(middle + 1, high)}"
        )
        return f"if({quote(self.column)} < {self.cuts[middle]}, {branches})"
