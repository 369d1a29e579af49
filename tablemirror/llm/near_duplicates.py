"""Cluster near-duplicate documents with tensored MinHash LSH and exact Jaccard verification.

No step materializes all pairs in a bucket, so a third of the corpus can be copies of one text:

1. Deduplicate identical shingle sets by digest, linking each duplicate to one representative.
2. Drop sets whose left half-keys are all unique, since they cannot collide in any LSH table. Only
   the remaining sets, the nodes, have their right half-keys computed and their shingles stored.
3. Verify each node against one hub node from its buckets, which connects most clusters.
4. Search buckets that still span multiple components in tiles of bounded size, most likely matches
   first, until every candidate pair is verified, pruned by a guaranteed upper bound on its
   overlap, or already in the same component.

LSH tables with the same left half-key share one shuffle. Right half-keys are compared within
tiles, unless a bucket is so large that shuffling by the full table key is cheaper.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.arrays import to_byte_buffer, groups, to_list_array
from tablemirror.llm.components import ConnectedComponents
from tablemirror.llm.frames import (
    Batches,
    Columns,
    Lookup,
    id_and_text,
    map_batches,
    map_chunks,
    filter_by_doc_ids,
)
from tablemirror.llm.minhash import (
    HALF_KEY_BYTES,
    LshBanding,
    symmetric_difference_lower_bound,
    parity_bitmap,
    compute_shingle_sets,
)
from tablemirror.operators.joins import salted_join
from tablemirror.storage import Scratch

_INITIAL_CANDIDATE_LIMIT = 4
_CANDIDATE_LIMIT_GROWTH = 32


@dataclass(frozen=True)
class DedupOptions:
    """Similarity and partitioning settings for near-duplicate detection.

    :param percent: minimum Jaccard similarity, as a percentage, for two shingle sets to match.
    :param banding: with the default, a 75% similar pair is a candidate with probability 99.999%.
    :param tile_rows: approximate number of sets per side of a tile. Does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    banding: LshBanding = LshBanding()
    tile_rows: int = 512


def find_near_duplicates(
    docs: DataFrame,
    options: DedupOptions = DedupOptions(),
    *,
    output: Scratch | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are compared on their full text. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and that document is kept. Rows with null or blank text, or a null
    ``doc_id``, match nothing and are kept. Rows sharing a ``doc_id`` are treated as one document,
    which can match on any of their texts.

    :param output: where to save the result. Defaults to a new directory that is not cleaned up.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs)
    with Scratch(spark) as scratch:
        sketches = scratch.save(_compute_sketches(texts, options))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        duplicates = Lookup(scratch, _find_exact_duplicates(scratch, valid_sketches))
        unique_sketches = duplicates.join(valid_sketches, ["doc_id", "digest"], "anti")
        candidate_texts = filter_by_doc_ids(
            scratch,
            texts,
            _filter_by_shared_half_key(scratch, unique_sketches, options),
        )
        search = _SimilaritySearch(
            scratch,
            scratch.save(_build_node_features(candidate_texts, options)),
            options,
        )

        components = ConnectedComponents(scratch)
        components.link(
            search.links_to_hubs().union(duplicates.rows.select("doc_id", "first"))
        )
        search.link_the_rest(components)
        shingle_counts = sketches.select("doc_id", "n_shingles")
        labelled = components.label(shingle_counts, "doc_id", "component_id")
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return (output or Scratch(spark)).save(labelled.withColumn("kept", is_kept))


def drop_near_duplicates(
    docs: DataFrame, options: DedupOptions = DedupOptions()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, deduplicated by id and text."""
    scratch = Scratch(docs.sparkSession)
    id_counts = find_near_duplicates(docs, options).groupBy("doc_id", "kept").count()
    is_repeated = F.col("count") > 1
    unique_docs = filter_by_doc_ids(
        scratch, docs, id_counts.filter(~F.col("kept") | is_repeated), "anti"
    )
    repeated_ids = Lookup(
        scratch, id_counts.filter(F.col("kept") & is_repeated).select("doc_id")
    )
    if not repeated_ids.size:
        return unique_docs
    return unique_docs.union(
        repeated_ids.sift(docs, "doc_id", "semi").dropDuplicates(["doc_id", "text"])
    )


class _SimilaritySearch:
    """Finds similar pairs among candidate shingle sets, each identified by a ``node`` id."""

    def __init__(
        self, scratch: Scratch, nodes: DataFrame, options: DedupOptions
    ) -> None:
        self._scratch = scratch
        self._suspects = nodes
        self._options = options
        features = scratch.save(_add_shared_shingle_counts(scratch, nodes, options))
        self._members = self._bucketed(features)

    def links_to_hubs(self) -> DataFrame:
        """Verify each node against the most frequent hub (most central node) of its buckets."""
        centrality = F.struct(
            2 * F.col("shareable") - F.col("n_shingles"), -F.col("node")
        )
        buckets = self._members.groupBy("key").agg(
            F.max_by("node", centrality).alias("hub"), F.count("*").alias("count")
        )
        hubs = Lookup(self._scratch, buckets.filter(F.col("count") > 1).drop("count"))
        node_hubs = hubs.join(self._members.select("key", "node"), ["key"], "inner")
        hub_counts = (
            node_hubs.filter(F.col("node") != F.col("hub"))
            .groupBy("node", "hub")
            .count()
        )
        top_hub = F.max_by("hub", F.struct("count", "hub")).alias("partner")
        return self._verified(hub_counts.groupBy("node").agg(top_hub))

    def link_the_rest(self, components: ConnectedComponents) -> None:
        """Verify and link candidates in rounds, raising the per-node limit until none remain."""
        candidate_limit = _INITIAL_CANDIDATE_LIMIT
        while True:
            members = components.label(self._members, "doc_id", "component")
            candidates, metrics = self._scratch.save_measured(
                _generate_candidate_pairs(
                    self._tiled(members), candidate_limit, self._options
                ),
                count=F.count("*"),
                more=F.bool_or("more"),
            )
            if metrics["count"]:
                components.link(self._verified(candidates.drop("more").distinct()))
            if not metrics["more"]:
                return
            candidate_limit *= _CANDIDATE_LIMIT_GROWTH

    def _bucketed(self, features: DataFrame) -> DataFrame:
        """Explode nodes by left half-key, or by full table key for oversized buckets."""
        n_keys = self._options.banding.half_keys
        members = _explode_left_half_keys(features, self._options)
        bucket_sizes = members.groupBy("key").count()
        oversized_buckets = bucket_sizes.filter(
            F.col("count") > n_keys * self._options.tile_rows
        )
        table_keys = F.transform(
            _hash_half_keys(n_keys, n_keys), lambda right: F.xxhash64("key", right)
        )
        keys = F.when(F.col("count").isNull(), F.array("key")).otherwise(table_keys)
        flagged_members = Lookup(self._scratch, oversized_buckets).join(
            members, ["key"]
        )
        return flagged_members.withColumn("key", F.explode(keys)).drop("count")

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Partition each bucket that spans multiple components into a grid of tiles.

        Nodes outside the bucket's largest component are probes, each replicated across a grid row.
        Every node is replicated down a grid column, so it is paired with each probe in one tile.
        """
        component_sizes = members.groupBy("key", "component").count().groupBy("key")
        bucket_size = F.sum("count")
        tile_rows = self._options.tile_rows
        grids = component_sizes.agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.ceil((bucket_size - F.max("count")) / tile_rows).alias("height"),
            F.ceil(bucket_size / tile_rows).alias("width"),
        )
        unresolved_buckets = Lookup(self._scratch, grids.filter(F.col("height") > 0))
        height = F.col("height")
        width = F.col("width")
        cell = F.col("cell")
        is_probe = F.col("component") != F.col("largest")
        row_start = F.pmod(F.xxhash64("node"), height) * width
        column_index = F.pmod(F.xxhash64("node"), width)
        row_cells = F.when(is_probe, F.sequence(row_start, row_start + width - 1))
        column_cells = F.sequence(column_index, height * width - 1, width)
        cells = F.explode(F.array_union(column_cells, row_cells.otherwise(F.array())))
        return (
            unresolved_buckets.join(members, ["key"], "inner")
            .withColumn("cell", cells)
            .select(
                F.xxhash64("key", "cell").alias("tile"),
                (is_probe & (cell - cell % width == row_start)).alias("is_probe"),
                (cell % width == column_index).alias("is_target"),
                *[
                    "band",
                    "node",
                    "component",
                    "n_shingles",
                    "shareable",
                    "signature",
                    "bitmap",
                ],
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return doc ids (``one``, ``other``) of the pairs that pass an exact Jaccard check."""
        shingle_sets = self._suspects.select("node", "doc_id", "shingles")
        pair_lookup = Lookup(self._scratch, pairs)
        partner_ids = Lookup(
            self._scratch, pair_lookup.rows.select("partner").distinct()
        )
        right = partner_ids.join(
            shingle_sets.toDF("partner", "other", "theirs"), ["partner"], "semi"
        )
        left = pair_lookup.join(shingle_sets, ["node"], "inner")
        joined = salted_join(
            left, right, ["partner"], "inner", skewed_like=pair_lookup.rows
        )
        overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
        size_sum = F.size("shingles").cast("long") + F.size("theirs")
        matches = joined.filter(_is_similar(overlap, size_sum, self._options))
        return matches.select(F.col("doc_id").alias("one"), "other")


def _is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, options: DedupOptions
) -> Column | np.ndarray:
    """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
    return (100 + options.percent) * overlap >= options.percent * size_sum


def _compute_sketches(texts: DataFrame, options: DedupOptions) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = compute_shingle_sets(batch["text"], options.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        left_signatures = [
            options.banding.signature(shingles, sides=1) for shingles in sets
        ]
        return [batch["doc_id"], list(map(len, sets)), digests, left_signatures]

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return map_chunks(texts, sketch_batch, schema)


def _build_node_features(texts: DataFrame, options: DedupOptions) -> DataFrame:
    def compute_features(batch: pa.RecordBatch) -> Columns:
        sets = compute_shingle_sets(batch["text"], options.shingle_words)
        signatures = [options.banding.signature(shingles) for shingles in sets]
        sizes = list(map(len, sets))
        bitmaps = list(map(parity_bitmap, sets))
        return [
            batch["doc_id"],
            sizes,
            signatures,
            bitmaps,
            to_list_array(sets, np.int64),
        ]

    schema = "doc_id long, n_shingles long, signature binary, bitmap binary, shingles array<long>"
    features = map_chunks(texts, compute_features, schema).filter(
        F.col("n_shingles") > 0
    )
    return features.withColumn("node", F.monotonically_increasing_id())


def _find_exact_duplicates(scratch: Scratch, sketches: DataFrame) -> DataFrame:
    """Return each duplicate set's ``doc_id``, ``digest`` and smallest matching id (``first``)."""
    min_id = F.min("doc_id").alias("first")
    max_id = F.max("doc_id").alias("last")
    duplicate_digests = (
        sketches.groupBy("digest")
        .agg(min_id, max_id)
        .filter(F.col("first") < F.col("last"))
    )
    canonical_ids = Lookup(scratch, duplicate_digests.drop("last"))
    members = canonical_ids.join(
        sketches.select("doc_id", "digest"), ["digest"], "inner"
    )
    return members.filter(F.col("doc_id") != F.col("first"))


def _hash_half_keys(start: int, count: int) -> Column:
    """Hash ``count`` half-keys of ``signature`` from index ``start``, each with its index."""

    def hash_half_key(index: Column) -> Column:
        key_bytes = F.substring("signature", index * HALF_KEY_BYTES + 1, HALF_KEY_BYTES)
        return F.xxhash64(index, key_bytes)

    return F.transform(
        F.sequence(F.lit(start), F.lit(start + count - 1)), hash_half_key
    )


def _explode_left_half_keys(sketches: DataFrame, options: DedupOptions) -> DataFrame:
    keys = _hash_half_keys(0, options.banding.half_keys)
    return sketches.select("*", F.posexplode(keys).alias("band", "key"))


def _filter_by_shared_half_key(
    scratch: Scratch, sketches: DataFrame, options: DedupOptions
) -> DataFrame:
    members = _explode_left_half_keys(sketches, options).select("key", "doc_id")
    buckets = members.groupBy("key").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return Lookup(scratch, buckets.filter("shared").select("key")).join(
        members, ["key"], "semi"
    )


def _add_shared_shingle_counts(
    scratch: Scratch, nodes: DataFrame, options: DedupOptions
) -> DataFrame:
    """Count each node's shingles that also occur in another node, an upper bound on any overlap.

    Nodes whose bound is below the threshold are dropped. This prunes the many sets that share only
    a common passage, with no false negatives and without generating pairs.
    """
    shingles = nodes.select("node", F.explode("shingles").alias("shingle"))
    sole_node = F.when(F.min("node") == F.max("node"), F.min("node")).alias("node")
    unique_counts = (
        shingles.groupBy("shingle").agg(sole_node).dropna().groupBy("node").count()
    )
    joined = Lookup(scratch, unique_counts).join(nodes.drop("shingles"), ["node"])
    n_shared = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    features = joined.withColumn("shareable", n_shared).drop("count")
    return features.filter(
        100 * F.col("shareable") >= options.percent * F.col("n_shingles")
    )


def _generate_candidate_pairs(
    tiles: DataFrame, limit: int, options: DedupOptions
) -> DataFrame:
    """Return the top ``limit`` candidates per probe and tile; ``more`` flags truncated results."""

    def search_tile(tile: pa.RecordBatch) -> Iterable[tuple[int, int, bool]]:
        is_probe, is_target, band, node, component, size, n_shared, _, bitmap = (
            column.to_numpy(zero_copy_only=False) for column in tile.columns[1:]
        )
        signatures = (
            to_byte_buffer(tile["signature"])[0].view("<u2").reshape(len(tile), -1)
        )
        for probe in np.flatnonzero(is_probe):
            size_sums = size + size[probe]
            max_overlap = np.minimum(n_shared, n_shared[probe])
            is_eligible = is_target & (component != component[probe])
            targets = np.flatnonzero(
                is_eligible & _is_similar(max_overlap, size_sums, options)
            )
            is_first_collision = options.banding.meet_first_in(
                band[probe], signatures[probe], signatures[targets]
            )
            targets, size_sums = (
                targets[is_first_collision],
                size_sums[targets[is_first_collision]],
            )
            min_diff = np.array(
                [
                    symmetric_difference_lower_bound(bitmap[probe], other)
                    for other in bitmap[targets]
                ]
            )
            n_candidates = _is_similar(
                (size_sums - min_diff) // 2, size_sums, options
            ).sum()
            top_k = np.argsort(min_diff / size_sums, kind="stable")[
                : min(n_candidates, limit)
            ]
            for partner in node[targets[top_k]]:
                yield max(node[probe], partner), min(
                    node[probe], partner
                ), n_candidates > limit

    def search_tiles(batches: Batches) -> Iterable[Columns]:
        for tile in groups(batches, "tile"):
            if pairs := list(search_tile(tile)):
                yield list(zip(*pairs, strict=True))

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        sorted_tiles, search_tiles, "node long, partner long, more boolean"
    )
