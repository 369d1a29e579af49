"""SQL ``MERGE`` as a DataFrame transformation: each function returns the full updated table.

SQL semantics apply. A key with a null component never matches. Target rows with duplicate keys are
all updated and are not deduplicated. A null in the source overwrites the target value. Multiple
source rows matching one target row raise an error.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tablemirror.errors import DuplicateKeyError
from tablemirror.functions.rows import any_null, any_of, column, columns
from tablemirror.operators.consolidate import find_duplicate_keys
from tablemirror.operators.joins import distinct_keys, salted_join
from tablemirror.operators.schemas import (
    conform_by_name,
    require_columns,
    add_missing_columns,
)

# Per-row merge actions.
UPDATED = "updated"
INSERTED = "inserted"
DECLINED = "declined"
KEPT = "kept"

RowValues = Mapping[str, Column]
UpdateRule = Callable[[RowValues, RowValues], Column]

_DELETE = "_merge_delete"
_OVERWRITE = "_merge_overwrite"
_IS_NEW = "_merge_is_new"
_ACTION = "_merge_action"


def differs_in(col_names: Sequence[str]) -> UpdateRule:
    """Build a rule that updates a row only if any of ``col_names`` differs from the source."""
    return lambda old, new: any_of(
        ~old[name].eqNullSafe(new[name]) for name in col_names
    )


def is_newer(*version_cols: str) -> UpdateRule:
    """Build a rule that updates a row only if the source has higher ``version_cols`` values.

    Columns are compared in the order given, and nulls sort lowest.
    """

    def build_version_struct(row: RowValues) -> Column:
        return F.struct(*[row[name].alias(name) for name in version_cols])

    return lambda old, new: build_version_struct(new) > build_version_struct(old)


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    *,
    update_when: UpdateRule | None = None,
    delete_when: Column | None = None,
    action_column: str | None = None,
    unique_source: bool = False,
    partial_source: bool = False,
) -> DataFrame:
    """Upsert ``source`` into ``target``: update matched rows and insert unmatched source rows.

    Columns are matched by name. Extra source columns are ignored and missing ones raise an error.

    :param update_when: decides from a matched row's old and new values whether to update it.
    :param delete_when: marks source rows that delete their matching target rows and are never inserted.
    :param action_column: name of an added column containing ``updated``, ``inserted``, ``declined``
        (matched, but skipped by ``update_when``) or ``kept`` (not matched).
    :param unique_source: skip the duplicate check because the source is known to have one row per key.
    :param partial_source: allow missing source columns. They keep their target values in matched rows
        and are null in inserted rows.
    """
    require_columns(target, keys)
    require_columns(source, keys)
    target_cols = target.columns
    source_cols = set(source.columns)
    source = add_missing_columns(source, target.schema) if partial_source else source
    is_delete = (
        F.lit(False) if delete_when is None else F.coalesce(delete_when, F.lit(False))
    )
    source_schema = StructType([*target.schema, StructField(_DELETE, BooleanType())])
    source = conform_by_name(source.withColumn(_DELETE, is_delete), source_schema)
    has_duplicate_keys = not unique_source and _require_single_match(
        target, source, keys
    )

    # A full outer join can neither broadcast a small source nor split a hot key. Instead, add a
    # placeholder target row for each new key (found from the key columns alone) and use one left join.
    # That join would send all rows of a duplicated new key to one task, so a source with duplicate
    # keys is split into matches and inserts first.
    keyed_source = source.filter(~any_null(keys))
    target_keys = distinct_keys(target, keys)
    base_df = target.withColumn(_IS_NEW, F.lit(False))
    inserts = source.filter(any_null(keys))
    if has_duplicate_keys:
        keyed_source, inserts = (
            salted_join(source, target_keys, keys, how) for how in ("semi", "anti")
        )
    else:
        new_keys = keyed_source.select(*columns(keys)).join(
            target_keys, list(keys), "anti"
        )
        base_df = base_df.unionByName(
            new_keys.withColumn(_IS_NEW, F.lit(True)), allowMissingColumns=True
        )

    incoming_df, new = _alias_source_columns(keyed_source, keys, source_schema.names)
    old = dict(zip(target_cols, columns(target_cols), strict=True))
    is_matched = new[keys[0]].isNotNull()
    is_new = F.col(_IS_NEW)
    overwrite = F.col(_OVERWRITE)
    upsert_condition = (
        is_matched
        if update_when is None
        else is_new | is_matched & update_when(old, new)
    )
    joined_df = salted_join(base_df, incoming_df, keys, skewed_like=target).withColumn(
        _OVERWRITE, upsert_condition
    )
    if delete_when is not None:
        joined_df = joined_df.filter(~is_matched | ~new[_DELETE])
        inserts = inserts.filter(~F.col(_DELETE))

    action = (
        F.when(is_new, INSERTED).when(overwrite, UPDATED).when(is_matched, DECLINED)
    )
    output_cols = [
        (
            F.when(overwrite, new[name]).otherwise(value).alias(name)
            if name in source_cols
            else value
        )
        for name, value in old.items()
    ]
    merged_df = joined_df.select(*output_cols, action.otherwise(KEPT).alias(_ACTION))
    merged_df = merged_df.union(inserts.select(*old.values(), F.lit(INSERTED)))
    if action_column is None:
        return merged_df.drop(_ACTION)
    return merged_df.withColumnRenamed(_ACTION, action_column)


def merge_with_soft_delete(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str] = ("id",),
    flag: str = "is_deleted",
) -> DataFrame:
    """Merge a full snapshot and soft-delete target rows missing from it by setting ``flag``.

    The flag is cleared if the row reappears in a later snapshot.
    """
    merged_df = merge(target.drop(flag), snapshot, keys, action_column=flag)
    return merged_df.withColumn(flag, column(flag) == KEPT)


def sync(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    flag: str = "synced",
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Upsert only new or changed rows, and set ``flag`` on the rows that were written.

    Rows that differ only in ``ignored`` columns are treated as unchanged.
    """
    update_rule = differs_in(target.drop(flag, *ignored).columns)
    merged_df = merge(
        target.drop(flag), source, keys, update_when=update_rule, action_column=flag
    )
    return merged_df.withColumn(flag, column(flag).isin(UPDATED, INSERTED))


def patch(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    *,
    flag: str | None = None,
    unique_source: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``update_cols`` in the target rows matched by ``updates``. Never inserts.

    :param flag: name of an added column indicating whether an update matched the row.
    :param unique_source: as in :func:`merge`.
    :param skewed_like: as in :func:`~tablemirror.operators.joins.salted_join`.
    """
    required_cols = [*keys, *update_cols]
    require_columns(target, required_cols)
    updates = conform_by_name(
        updates, StructType([target.schema[name] for name in required_cols])
    )
    if not unique_source:
        _require_single_match(target, updates, keys)

    incoming_df, new = _alias_source_columns(updates, keys, required_cols)
    is_matched = new[keys[0]].isNotNull()
    output_cols = {name: column(name) for name in target.columns}
    for name in update_cols:
        output_cols[name] = (
            F.when(is_matched, new[name]).otherwise(output_cols[name]).alias(name)
        )
    if flag is not None:
        output_cols[flag] = is_matched.alias(flag)
    return salted_join(target, incoming_df, keys, skewed_like=skewed_like).select(
        *output_cols.values()
    )


def _alias_source_columns(
    source: DataFrame, keys: Sequence[str], col_names: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the keys plus aliased ``col_names``, and a mapping from original name to aliased column."""
    aliases = {name: f"_merge_new_{index}" for index, name in enumerate(col_names)}
    aliased_cols = [column(name).alias(alias) for name, alias in aliases.items()]
    return source.select(*columns(keys), *aliased_cols), {
        name: F.col(alias) for name, alias in aliases.items()
    }


def _require_single_match(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> bool:
    """Raise if a duplicate source key exists in the target; otherwise return whether any are duplicated.

    Only key columns are read, and the target is scanned only if the source has duplicate keys.
    """
    duplicate_keys = find_duplicate_keys(source.filter(~any_null(keys)), keys)
    if duplicate_keys.isEmpty():
        return False
    conflict = (
        distinct_keys(target, keys).join(duplicate_keys, list(keys), "semi").first()
    )
    if conflict is not None:
        raise DuplicateKeyError(
            f"several source rows match the target row with {conflict.asDict()}"
        )
    return True
