"""Scaled text sketches based on FracMinHash (Irber et al., 2022).

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range. Sampling is
consistent across texts, so sketches can be merged by union. Unlike fixed-size sketches, they also
support containment queries between texts of very different lengths, such as a paragraph and a
book. Everything is implemented as native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.expressions import WORD_PATTERN, let
from tablemirror.llm.frames import id_and_text
from tablemirror.operators.joins import lookup_join

SCALE = 8
SHINGLE_WORDS = 5


def sketch(text: Column, scale: int = SCALE, width: int = SHINGLE_WORDS) -> Column:
    """Return the sampled hashes of the text's lowercased ``width``-word shingles, sorted ascending.

    Text shorter than ``width`` words is treated as a single shingle. The sketch is empty for null
    or blank text, and may also be empty for text with roughly ``scale`` shingles or fewer.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, width)), 1
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    return F.sort_array(
        F.array_distinct(downsample_sketch(let(_words(text), hash_shingles), scale))
    )


def text_hash(text: Column) -> Column:
    """Hash all words, ignoring case and spacing like :func:`sketch`. Null is treated as empty."""
    return F.xxhash64(_words(F.coalesce(text, F.lit(""))))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to ``scale``, which must be at least its original scale."""
    return F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)


def merge(one: Column, other: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(one, other))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(reference, query)), F.size(query))


def estimate_jaccard(
    one: Column, other: Column, one_hash: Column, other_hash: Column
) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches and :func:`text_hash` values.

    Two empty sketches carry no information, so the result falls back to 1 if the text hashes
    match and 0 otherwise.
    """
    exact_match = (one_hash == other_hash).cast("double")
    return let(
        F.size(F.array_intersect(one, other)),
        lambda overlap: F.coalesce(
            F.try_divide(overlap, F.size(one) + F.size(other) - overlap), exact_match
        ),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def compute_fingerprints(docs_df: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row, including duplicates and null IDs."""
    return id_and_text(docs_df).select(
        "doc_id", sketch(F.col("text"), scale).alias("sketch")
    )


def estimate_containment(fingerprints_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Estimate each document's containment in a corpus, returning ``doc_id`` and ``containment``.

    Both inputs must come from :func:`compute_fingerprints` at the same scale. Corpus sketches are
    exploded and merged as rows, so the corpus can be any size. Rows sharing a ``doc_id`` count as
    one document, and an empty sketch yields null.
    """
    corpus_hashes_df = corpus_df.select(F.explode("sketch").alias("hash")).distinct()
    doc_hashes_df = fingerprints_df.select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    )
    joined_df = lookup_join(
        doc_hashes_df, corpus_hashes_df.withColumn("found", F.lit(True)), ["hash"]
    )
    match_ratio = F.try_divide(F.count("found"), F.count("hash"))
    return joined_df.groupBy("doc_id").agg(match_ratio.alias("containment"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
