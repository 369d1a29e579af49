"""Traverse the hierarchy of a self-referencing table, handling arbitrary depth and cycles.

Each function takes ``edges`` with the columns ``id`` (unique, never null) and ``parent_id``.
They use pointer jumping: each iteration doubles the distance covered, so a chain of a million rows
takes twenty iterations. Every iteration is checkpointed to scratch storage, which truncates the
query plan and lets the traversal survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.operators.joins import salted_join
from tablemirror.storage import Scratch


def compute_load_levels(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each row's ``root_id`` and ``load_level``, its depth below that root.

    A root has no parent in the table. A row in or below a cycle has no root and is marked ``blocked``.
    """
    parents = edges.select(
        F.col("id").alias("parent_id"), F.lit(True).alias("has_parent")
    )
    flagged_edges = salted_join(edges.select("id", "parent_id"), parents, ["parent_id"])
    root_paths = _find_nearest_ancestor(
        scratch.save(flagged_edges), F.col("has_parent").isNull(), scratch
    )
    has_root = F.col("arrived")
    return root_paths.select(
        "id",
        F.when(has_root, F.col("at")).alias("root_id"),
        F.when(has_root, F.col("hops").cast("int")).alias("load_level"),
        (~has_root).alias("blocked"),
    )


def find_descendants(edges: DataFrame, is_start: Column, scratch: Scratch) -> DataFrame:
    """Return the ids matching ``is_start`` and their descendants, with minimum ``hops`` from a start node."""
    descendants = _find_nearest_ancestor(edges, is_start, scratch).filter("arrived")
    return descendants.select("id", F.col("hops").cast("int"))


def find_ancestors(edges: DataFrame, is_start: Column, scratch: Scratch) -> DataFrame:
    """Return the ids matching ``is_start`` and their ancestors, with minimum ``hops`` from a start node."""
    # Loop invariant: `visited` has all ids fewer than `stride` hops above a start node, and `jumps`
    # maps an id to its ancestor exactly `stride` hops up. A single join advances both along `jumps`.
    null_id = F.lit(None).cast(edges.schema["id"].dataType)
    visited = (
        edges.filter(is_start).select(null_id, "id", F.lit(0)).toDF("id", "at", "hops")
    )
    jumps = edges.select("id", "parent_id", F.lit(1)).toDF("id", "at", "hops").dropna()
    is_jump = F.col("id").isNotNull()
    stride = 1
    while True:
        jump_lookup = jumps.selectExpr("id AS at", "at AS next")
        joined_df = salted_join(visited.union(jumps), jump_lookup, ["at"], "inner")
        paths = visited.union(joined_df.select("id", "next", F.col("hops") + stride))
        shortest_paths, metrics = scratch.save_measured(
            paths.groupBy("id", "at").agg(F.min("hops").alias("hops")),
            farthest=F.max(F.when(~is_jump, F.col("hops"))),
        )
        visited = shortest_paths.filter(~is_jump)
        jumps = shortest_paths.filter(is_jump)
        stride *= 2
        if metrics["farthest"] != stride - 1:
            return visited.selectExpr("at AS id", "hops").join(
                edges.select("id"), "id", "semi"
            )


def _find_nearest_ancestor(
    edges: DataFrame, condition: Column, scratch: Scratch
) -> DataFrame:
    """Find each row's nearest ancestor that matches ``condition``, counting the row itself.

    Returns ``id``, ``at``, ``hops`` and ``arrived``. A row with no match is omitted if the traversal
    reached the end of its parent chain, and otherwise has ``arrived`` set to false.
    """
    is_match = F.coalesce(condition, F.lit(False))
    initial_paths = edges.filter(is_match | F.col("parent_id").isNotNull()).select(
        "id",
        F.when(is_match, F.col("id")).otherwise(F.col("parent_id")).alias("at"),
        (~is_match).cast("bigint").alias("hops"),
        is_match.alias("arrived"),
    )
    is_resolved = F.col("arrived")
    # Loop invariant: `resolved` has the rows fewer than `stride` hops below a match, and `pending` rows
    # have advanced `stride` hops. Each pending path is then extended by that of its current ancestor.
    resolved = initial_paths.filter(is_resolved)
    pending = initial_paths.filter(~is_resolved)
    stride = 1
    while True:
        jump_lookup = resolved.union(pending).toDF(
            "at", "next", "more_hops", "next_arrived"
        )
        extended_paths = salted_join(pending, jump_lookup, ["at"], "inner").selectExpr(
            "id", "next AS at", "hops + more_hops AS hops", "next_arrived AS arrived"
        )
        paths, metrics = scratch.save_measured(
            extended_paths, deepest=F.max(F.when(is_resolved, F.col("hops")))
        )
        resolved = resolved.union(paths.filter(is_resolved))
        pending = paths.filter(~is_resolved)
        stride *= 2
        # Depths are contiguous: if the deepest level covered so far is empty, so are all deeper levels.
        if metrics["deepest"] != stride - 1:
            return resolved.union(pending)
