"""Exact integer arithmetic and decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def floor_div(value: Column, divisor: int) -> Column:
    """Compute ``value // divisor`` for a positive divisor. Exact for every 64-bit integer."""
    truncated_quotient = F.call_function(
        "div", value.cast("bigint"), F.lit(divisor).cast("bigint")
    )
    return truncated_quotient - (value % divisor < 0).cast("int")


def parse_plain_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse digits with an optional fractional part, within the type's precision and scale.

    Any other input returns null. A plain cast would also accept ``1e2`` or ``-1`` and round excess
    decimal places, but in manually entered data such values are usually typos.
    """
    integer_pattern = f"[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
    fraction_pattern = rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
    return F.when(
        text.rlike(rf"\A{integer_pattern}{fraction_pattern}\z"),
        text.try_cast(data_type),
    )
