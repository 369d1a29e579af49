"""Flatten specimen properties and instrument settings into columns for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemirror.lab.dataset import read
from tablemirror.operators.consolidate import latest_per_key, overlay_layers
from tablemirror.operators.flatten import JsonMember, pivot_properties, unpack_json

PROPERTY_KEY = ("specimen_id", "prop_name")
COMMON_PROPERTIES = ("tube", "fasting", "thaw_count", "box")
SETTINGS_FIELDS = {
    "protocol": JsonMember(("protocol",), "string"),
    "cycles": JsonMember(("cycles",), "int"),
    "reagent_lot": JsonMember(("reagent", "lot"), "string"),
}


def layer_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each specimen property to its value in the highest layer that sets it."""
    return overlay_layers(read(spark, data_dir, "specimen_props"), PROPERTY_KEY)


LAYER_OVERLAY_SQL = """
SELECT * FROM specimen_props QUALIFY layer = max(layer) OVER (PARTITION BY specimen_id, prop_name)
"""


def props_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the effective values of the common properties into columns for each specimen."""
    effective_props = latest_per_key(
        read(spark, data_dir, "specimen_props"), PROPERTY_KEY, ["layer"]
    )
    effective_props = effective_props.withColumnRenamed("specimen_id", "id")
    wide_df = pivot_properties(
        effective_props, ["id"], "prop_name", "prop_value", COMMON_PROPERTIES
    )
    specimens = read(spark, data_dir, "specimens").select("id", "barcode")
    return specimens.join(wide_df, "id", "left").fillna(0, ["n_props"])


PROPS_WIDE_TABLE_SQL = f"""
SELECT id, barcode,
       max(prop_value) FILTER (prop_name = 'tube') AS tube,
       max(prop_value) FILTER (prop_name = 'fasting') AS fasting,
       max(prop_value) FILTER (prop_name = 'thaw_count') AS thaw_count,
       max(prop_value) FILTER (prop_name = 'box') AS box,
       count(prop_value) AS n_props
FROM specimens LEFT JOIN ({LAYER_OVERLAY_SQL}) ON specimen_id = id
GROUP BY id, barcode
"""


def json_column_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the protocol, cycles and reagent lot from each instrument run's JSON settings."""
    runs = read(spark, data_dir, "instrument_runs").select("id", "settings")
    return unpack_json(runs, "settings", SETTINGS_FIELDS)


JSON_COLUMN_UNPACK_SQL = """
WITH parsed AS (SELECT id, TRY_CAST(settings AS JSON) AS doc FROM instrument_runs)
SELECT id, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(doc, '$.protocol') = 'VARCHAR' THEN doc ->> '$.protocol' END AS protocol,
       CASE WHEN json_type(doc, '$.cycles') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.cycles' AS INTEGER) END AS cycles,
       CASE WHEN json_type(doc, '$.reagent.lot') = 'VARCHAR'
            THEN doc ->> '$.reagent.lot' END AS reagent_lot
FROM parsed
"""
