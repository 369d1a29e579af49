"""Validate and cast DataFrames to match a target schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DatetimeType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from tablemirror.errors import SchemaMismatchError
from tablemirror.functions.rows import any_of, column, columns


def require_columns(df: DataFrame, column_names: Iterable[str]) -> None:
    """Raise :class:`SchemaMismatchError` if ``df`` is missing any of the given columns."""
    existing = set(df.columns)
    missing = [name for name in column_names if name not in existing]
    if missing:
        raise SchemaMismatchError(f"missing columns {missing}; found {df.columns}")


def conform_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns by name to match ``schema``, dropping any extras."""
    require_columns(df, schema.names)
    return _cast_to_schema(df.select(*columns(schema.names)), schema)


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``, like SQL ``INSERT``."""
    if len(df.columns) != len(schema):
        raise SchemaMismatchError(
            f"expected {len(schema)} columns, found {len(df.columns)}"
        )
    return _cast_to_schema(df.toDF(*schema.names), schema)


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a null column for each field of ``schema`` that is missing from ``df``."""
    existing = set(df.columns)
    null_cols = [
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema
        if f.name not in existing
    ]
    return df.select("*", *null_cols)


def has_same_columns(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether both DataFrames have the same column names and types, ignoring order."""
    return dict(left_df.dtypes) == dict(right_df.dtypes)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast using table insert rules, but without rounding or truncation.

    A value that the target type cannot represent exactly fails the job that writes it.
    """
    checked_cols = {
        source.name: _cast_losslessly(source, target.dataType)
        for source, target in zip(df.schema, schema, strict=True)
        if source.dataType.simpleString() != target.dataType.simpleString()
    }
    return (df.withColumns(checked_cols) if checked_cols else df).to(
        schema.toNullable()
    )


def _cast_losslessly(field: StructField, target_type: DataType) -> Column:
    value = column(field.name)
    error = F.raise_error(
        f"a value of {field.name} does not fit {target_type.simpleString()}"
    )
    return F.when(_is_lossy_cast(value, field.dataType, target_type), error).otherwise(
        value
    )


def _is_lossy_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Check whether casting to ``target`` would change ``value`` or any nested value."""

    def both_are(type_class: type) -> bool:
        return isinstance(source, type_class) and isinstance(target, type_class)

    def any_lossy(items: Column, from_type: DataType, to_type: DataType) -> Column:
        return F.exists(items, lambda item: _is_lossy_cast(item, from_type, to_type))

    if both_are(ArrayType):
        return any_lossy(value, source.elementType, target.elementType)
    if both_are(MapType):
        has_lossy_key = any_lossy(F.map_keys(value), source.keyType, target.keyType)
        return has_lossy_key | any_lossy(
            F.map_values(value), source.valueType, target.valueType
        )
    if both_are(StructType):
        types = {field.name.lower(): field.dataType for field in target}
        common_fields = [field for field in source if field.name.lower() in types]
        return any_of(
            [
                _is_lossy_cast(value[f.name], f.dataType, types[f.name.lower()])
                for f in common_fields
            ]
        )
    if source != target and (both_are(NumericType) or both_are(DatetimeType)):
        return ~value.try_cast(target).try_cast(source).eqNullSafe(value)
    return F.lit(False)
