"""Compare hierarchy traversals with plain Python reference implementations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tablemirror.operators.hierarchy import (
    find_ancestors,
    find_descendants,
    compute_load_levels,
)
from tablemirror.session import run_in_parallel
from tests.support import to_multiset, make_df


def chain(depth):
    return {node: node - 1 for node in range(depth + 1)}


def tangle(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, node, 999, *range(80)]) for node in range(80)}


# Chain depths fall just below, at and just above the maximum depth an iteration covers.
HIERARCHY_CASES = {
    **{f"chain of {depth}": (chain(depth), {0, depth}) for depth in (2, 3, 4, 15, 16)},
    "chain chosen in the middle": (chain(40), {20}),
    "ring": ({node: (node + 1) % 37 for node in range(37)}, {5}),
    "star with nothing chosen": ({0: None} | dict.fromkeys(range(1, 50), 0), set()),
    "tangle": (tangle(1), {3, 17, 60}),
    "empty": ({}, set()),
}


def get_ancestor_path(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_traversals_match_reference(spark, scratch, shape):
    parents, start_nodes = HIERARCHY_CASES[shape]
    edges_df = make_df(
        spark,
        "id bigint, parent_id bigint, chosen boolean",
        *[
            (node, parent, node in start_nodes or None)
            for node, parent in parents.items()
        ],
    )
    levels = []
    descendant_hops = {}
    ancestor_hops = {}
    for node in parents:
        path = get_ancestor_path(parents, node)
        has_cycle = parents[path[-1]] in parents
        root, level = (None, None) if has_cycle else (path[-1], len(path) - 1)
        levels.append((node, root, level, has_cycle))
        for hops, ancestor in enumerate(path):
            if ancestor in start_nodes:
                descendant_hops.setdefault(node, hops)
            if node in start_nodes:
                ancestor_hops[ancestor] = min(hops, ancestor_hops.get(ancestor, hops))

    traversals = [
        lambda: compute_load_levels(edges_df, scratch),
        lambda: find_descendants(edges_df, F.col("chosen"), scratch),
        lambda: find_ancestors(edges_df, F.col("chosen"), scratch),
    ]
    actual = run_in_parallel(
        spark, lambda traverse: to_multiset(traverse()), traversals, len(traversals)
    )
    assert actual == [
        to_multiset(levels),
        to_multiset(descendant_hops.items()),
        to_multiset(ancestor_hops.items()),
    ]


def test_iteration_count_is_logarithmic_in_depth(spark, scratch, monkeypatch):
    saved_dfs, original_save = [], scratch.save
    monkeypatch.setattr(
        scratch, "save", lambda df: saved_dfs.append(df) or original_save(df)
    )
    edges_df = spark.range(50_000).withColumn("parent_id", F.col("id") - 1)
    assert (
        compute_load_levels(edges_df, scratch)
        .filter("root_id = 0 AND load_level = id")
        .count()
        == 50_000
    )
    assert len(saved_dfs) == 1 + math.ceil(math.log2(50_000))
