"""Column expressions for source and mirror table names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def qualified_name(schema: Column, table: Column) -> Column:
    """Return the unquoted ``schema.table`` name, or null if either part is null."""
    return F.concat(schema, F.lit("."), table)


def strip_schema(name: Column) -> Column:
    """Remove the prefix up to and including the first dot, if any: ``a.b.c`` becomes ``b.c``."""
    return F.substr(name, F.instr(name, ".") + 1)


def like_match(value: Column, pattern: str) -> Column:
    """Match a case-sensitive SQL ``LIKE`` pattern. A backslash escapes ``%`` or ``_``."""
    return value.like(pattern)


def target_name(table: Column) -> Column:
    """Normalize a source table name for use in the mirror.

    Catalogs are case-insensitive and accept only letters, digits and underscores, so A-Z are
    lowercased and each unsupported character is replaced with an underscore.
    """
    lowercased = F.translate(table, ascii_uppercase, ascii_lowercase)
    return F.regexp_replace(lowercased, "[^a-z0-9_]", "_")
