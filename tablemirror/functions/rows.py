"""Row-level expressions. Column names may contain dots, spaces and quotes."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

FLOATING_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType)

# Without these formats, JSON serialization truncates timestamps to milliseconds.
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quote(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [column(name) for name in names]


def make_unique_name(candidate: str, names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``names``, ignoring case."""
    existing_names = {name.lower() for name in names}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def row_struct(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct, in which null equals null and NaN equals NaN."""
    return F.struct(*columns(names))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none.

    Builds a balanced expression tree, because chaining hundreds of columns overflows Spark's stack.
    """
    operands = list(conditions) or [F.lit(False)]
    mid = len(operands) // 2
    return any_of(operands[:mid]) | any_of(operands[mid:]) if mid else operands[0]


def any_null(names: Iterable[str]) -> Column:
    """Return whether any of the named columns is null."""
    return any_of(column(name).isNull() for name in names)


def null_safe_isin(name: str, values: Collection[Any]) -> Column:
    """Return whether the column's value is in ``values``, where None matches null. Never null."""
    non_null_match = column(name).isNotNull() & column(name).isin(
        [v for v in values if v is not None]
    )
    return non_null_match | column(name).isNull() if None in values else non_null_match


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Compute a 64-bit row hash that is sensitive to null positions.

    Spark's hash skips nulls, so ``(1, null)`` and ``(null, 1)`` would otherwise collide.
    """
    hash_inputs = [F.lit(seed)]
    for field in schema:
        value = column(field.name)
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        hash_inputs += [
            value.isNull(),
            F.to_json(value, _MICROSECOND_FORMAT_OPTIONS) if is_nested else value,
        ]
    return F.xxhash64(*hash_inputs)


def row_digest(schema: StructType) -> Column:
    """Compute the row's SHA-256 digest, a 32-byte fingerprint regardless of row size."""
    canonical_strings = [
        to_canonical_string(column(field.name), field.dataType) for field in schema
    ]
    return F.unhex(F.sha2(F.to_json(F.array(*canonical_strings)), 256))


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Serialize ``value`` so that two values yield the same string if and only if they are equal."""
    if isinstance(data_type, NESTED_TYPES):
        return F.to_json(value, _MICROSECOND_FORMAT_OPTIONS)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return F.date_format(value, _MICROSECOND_FORMAT_OPTIONS["timestampFormat"])
    if isinstance(data_type, FLOATING_TYPES):
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0).cast("string")
    return value.cast("string")
