"""Flatten semi-structured data into typed columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions import json_text
from tablemirror.functions.rows import column, columns


@dataclass(frozen=True)
class JsonMember:
    """The path and expected data type of a value in a JSON object."""

    path: tuple[str, ...]
    data_type: str


def unpack_json(
    df: DataFrame, json_col: str, members: Mapping[str, JsonMember]
) -> DataFrame:
    """Replace ``json_col`` with an ``is_object`` flag and one column per member.

    A member is null if it is missing or has the wrong type, or if the input is not a JSON object.
    """
    marked_json = F.col("_marked")
    parsed_members = json_text.parse_members(
        marked_json, [member.path for member in members.values()]
    )
    parsed_df = (
        df.withColumn("_marked", json_text.mark_strings(column(json_col)))
        .withColumn("is_object", json_text.is_json_object(marked_json))
        .withColumn("_found", F.when(F.col("is_object"), parsed_members))
    )
    member_cols = [
        json_text.get_typed_member(
            F.col("_found"), member.path, member.data_type
        ).alias(name)
        for name, member in members.items()
    ]
    passthrough_cols = [name for name in df.columns if name != json_col]
    return parsed_df.select(*columns(passthrough_cols), "is_object", *member_cols)


def pivot_properties(
    properties: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    property_names: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with a column for each of ``property_names``.

    ``properties`` must have one row per key and property name. ``n_props`` counts all of a key's
    non-null properties, including those not in ``property_names``.
    """
    pivot_exprs = [
        F.max(F.when(column(name_col) == name, column(value_col))).alias(name)
        for name in property_names
    ]
    return properties.groupBy(*columns(keys)).agg(
        *pivot_exprs, F.count(column(value_col)).alias("n_props")
    )
