"""Strictly typed access to JSON stored in string columns.

Spark's JSON parser is permissive: it reads ``7`` and ``"7"`` as the same string and ignores
trailing content after the first value. To work around this, every JSON string, including member
names, is prefixed with a marker before parsing. The marker shows whether a parsed value was a
string, and guarantees that an unmarked member name cannot collide with one in the input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

_STRING_MARKER = "~"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Spark accepts these non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The pattern that a JSON literal must match for each non-string Spark type.
_LITERAL_PATTERNS = {
    "boolean": "true|false",
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9].*",
}


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string in ``text`` with the marker that this module's parsers expect."""
    return F.regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')


def is_json_object(marked_json: Column) -> Column:
    """Return whether the input is a single valid JSON object with no trailing content. Never null.

    The input is parsed as the first element of an array whose second element must be a sentinel.
    """
    wrapped = F.concat(F.lit("["), marked_json, F.lit(',{"end":true}]'))
    sentinel_flags = F.from_json(
        wrapped, "array<struct<end:boolean>>", _STRICT_JSON_OPTIONS
    )["end"]
    is_fully_parsed = sentinel_flags.eqNullSafe(F.array(F.lit(None), F.lit(True)))
    return is_fully_parsed & marked_json.rlike(r"\A\s*\{")


def parse_members(marked_json: Column, paths: Iterable[Sequence[str]]) -> Column:
    """Parse the members at ``paths`` into a struct for :func:`get_typed_member`."""
    return F.from_json(marked_json, _build_nested_schema(paths), _STRICT_JSON_OPTIONS)


def get_typed_member(parsed: Column, path: Sequence[str], data_type: str) -> Column:
    """Return the member at ``path`` as ``data_type``, or null on a type mismatch or failed cast.

    Types are not coerced: ``"12"`` and ``12.0`` are not integers, and ``12`` is not a string.
    """
    value = parsed
    for name in path:
        value = value[_STRING_MARKER + name]
    if data_type == "string":
        return F.when(
            value.startswith(_STRING_MARKER),
            F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
        )
    return F.when(
        value.rlike(rf"\A({_LITERAL_PATTERNS[data_type]})\z"), value.try_cast(data_type)
    )


def _build_nested_schema(paths: Iterable[Sequence[str]]) -> DataType:
    """Build a nested struct type with a string leaf field for each path."""
    subpaths_by_field = defaultdict(list)
    for path in paths:
        if not path:
            return StringType()
        subpaths_by_field[path[0]].append(path[1:])
    return StructType(
        [
            StructField(_STRING_MARKER + name, _build_nested_schema(subpaths))
            for name, subpaths in subpaths_by_field.items()
        ]
    )
