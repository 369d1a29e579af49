"""Score toxicity with a k-nearest neighbours (kNN) classifier using TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours over the full vocabulary would only share its
topic. Vectors are therefore restricted to terms associated with the toxic label, which Spark
selects by counting every term in every labelled document. The nearest neighbour search is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.arrays import WordBatch
from tablemirror.llm.block_max import BlockMaxIndex, TermVector
from tablemirror.llm.frames import CHUNK_BYTES, Columns, Lookup, id_and_text, map_chunks
from tablemirror.llm.near_duplicates import find_near_duplicates
from tablemirror.session import get_shuffle_partitions
from tablemirror.storage import Scratch

EVIDENCE_TYPE = "array<struct<doc_id: long, similarity: double, toxic_share: double>>"

_NEAR = 0.1
_MAX_CALIBRATION_VECTORS = 2_000


@dataclass(frozen=True)
class ToxicityOptions:
    """Toxicity classifier settings.

    :param neighbours: number of nearest neighbours that vote.
    :param max_examples: maximum number of labelled documents to index, sampled by hash.
    :param chance_terms: upper bound on the expected number of false-positive toxic terms.
    """

    neighbours: int = 15
    max_examples: int = 100_000
    chance_terms: float = 100.0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``terms`` and ``evidence`` per row, using only its full text.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels are ignored, duplicate texts count once,
    and conflicting labels resolve to toxic. ``score`` is the calibrated probability of label 1,
    ``terms`` holds the text's toxic terms, and ``evidence`` lists the voting neighbours, nearest
    first. Text with no toxic terms, including null, gets the base rate of examples with no such
    terms. Without labels, every score is 0. Duplicate rows and null ids are kept.
    """
    spark = docs.sparkSession
    texts_df = id_and_text(docs)
    with Scratch(spark) as scratch:
        examples = _deduplicate_examples(scratch, texts_df, labels)
        vocabulary = _select_toxic_terms(scratch, texts_df, examples, options)
        vectors_df = Scratch(spark).save(_count_terms(texts_df, vocabulary))
        sample_df = examples.rows.orderBy(F.xxhash64("doc_id")).limit(
            options.max_examples
        )
        sample_vectors_df = Lookup(scratch, sample_df).join(
            vectors_df, ["doc_id"], "inner"
        )
        vector = F.max(F.struct("n_words", "numbers", "counts")).alias("vector")
        training_df = (
            sample_vectors_df.groupBy("doc_id", "toxic")
            .agg(vector)
            .select("doc_id", "toxic", "vector.*")
        )
        idf = _compute_idf(vectors_df, len(vocabulary))
        index = ExampleIndex(
            training_df.toArrow().sort_by("doc_id"), idf, options.neighbours
        )

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        term_ids, counts = (
            list(map(tuple, chunk[name].to_pylist())) for name in ("numbers", "counts")
        )
        log_odds, evidence = zip(*map(cache(index.vote), term_ids, counts), strict=True)
        scores = map(index.probability, log_odds, counts, chunk["n_words"].to_pylist())
        return [chunk["doc_id"], list(scores), chunk["terms"], evidence]

    schema = f"doc_id long, score double, terms string, evidence {EVIDENCE_TYPE}"
    # Vectors are small but slow to search, so partitioning by file size would give too few tasks.
    return map_chunks(
        vectors_df.repartition(get_shuffle_partitions(spark)),
        score_chunk,
        schema,
        column="terms",
    )


class LabelledExample(NamedTuple):
    """Metadata for a labelled document, excluding its vector."""

    doc_id: int
    toxic: int
    n_words: int


class ExampleIndex:
    """kNN index of labelled examples. Equal vectors share a row, so duplicates add no cost."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, n_neighbours: int) -> None:
        self._idf, self._neighbours = idf, n_neighbours
        examples_by_vector = defaultdict(list)
        for *example, term_ids, counts in zip(
            *examples.to_pydict().values(), strict=True
        ):
            examples_by_vector[tuple(term_ids), tuple(counts)].append(
                LabelledExample(*example)
            )
        empty_vector_labels = [
            example.toxic for example in examples_by_vector.pop(((), ()), [])
        ]
        prior = examples["toxic"].to_numpy().sum() / (len(examples) + 1)
        self._background = (sum(empty_vector_labels) + prior) / (
            len(empty_vector_labels) + 1
        )

        # Sort rows with the same terms together to keep the block maxima low.
        rows = dict(
            sorted(
                examples_by_vector.items(), key=lambda item: (len(item[0][0]), item[0])
            )
        )
        self._index = BlockMaxIndex([self._vector(*key) for key in rows])
        self._doc_ids = np.array([row[0].doc_id for row in rows.values()], np.int64)
        self._sizes = np.array([len(row) for row in rows.values()], np.int64)
        self._toxic = np.array(
            [sum(example.toxic for example in row) for row in rows.values()], np.int64
        )
        self._calibration = self._calibrate(rows)

    def vote(
        self, term_ids: Sequence[int], counts: Sequence[int]
    ) -> tuple[float, list[tuple]]:
        """Return the kNN log odds for a text with these terms, and the neighbours that voted."""
        rows, similarities = self._index.nearest(
            self._vector(term_ids, counts), self._neighbours
        )
        sizes = self._sizes[rows]
        toxic_counts = self._toxic[rows]
        in_top_k = np.cumsum(sizes) - sizes < self._neighbours
        columns = (
            column[in_top_k].tolist()
            for column in (self._doc_ids[rows], similarities, toxic_counts / sizes)
        )
        return self._log_odds(similarities, sizes, toxic_counts), list(
            zip(*columns, strict=True)
        )

    def probability(
        self, log_odds: float, counts: Sequence[int], n_words: int
    ) -> float:
        """Convert the kNN log odds to a calibrated probability that the text is toxic."""
        if not counts:
            return self._background
        return _sigmoid(self._calibration @ _build_features(log_odds, counts, n_words))

    def _vector(self, term_ids: Sequence[int], counts: Sequence[int]) -> TermVector:
        terms = np.array(term_ids, np.int64)
        weights = (1 + np.log(counts)) * self._idf[terms]
        return TermVector(terms, weights / np.linalg.norm(weights))

    def _log_odds(
        self, similarities: np.ndarray, sizes: np.ndarray, toxic_counts: np.ndarray
    ) -> float:
        """Compute inverse-distance-weighted log odds, with the base rate as one distant vote."""
        vote_counts = np.clip(self._neighbours - (np.cumsum(sizes) - sizes), 0, sizes)
        weights = vote_counts * (1 + _NEAR) / (1 + _NEAR - similarities)
        toxic_votes = weights @ (toxic_counts / np.maximum(sizes, 1)) + self._background
        toxic_share = min(max(toxic_votes / (weights.sum() + 1), 1e-3), 1 - 1e-3)
        return np.log(toxic_share / (1 - toxic_share))

    def _calibrate(self, rows: Mapping[tuple, list[LabelledExample]]) -> np.ndarray:
        """Fit Platt scaling on the examples' leave-one-out log odds."""
        features, labels = [], []
        stride = len(rows) // _MAX_CALIBRATION_VECTORS + 1
        for row, ((term_ids, counts), examples) in islice(
            enumerate(rows.items()), 0, None, stride
        ):
            vector = self._vector(term_ids, counts)
            neighbours, similarities = self._index.nearest(vector, self._neighbours + 1)
            sizes, toxic_counts, is_self = (
                self._sizes[neighbours],
                self._toxic[neighbours],
                neighbours == row,
            )
            log_odds = [
                self._log_odds(
                    similarities, sizes - is_self, toxic_counts - is_self * label
                )
                for label in (0, 1)
            ]
            features += [
                _build_features(log_odds[example.toxic], counts, example.n_words)
                for example in examples
            ]
            labels += [example.toxic for example in examples]
        return _fit_logistic_regression(np.reshape(features, (-1, 4)), np.array(labels))


def _build_features(
    log_odds: float, counts: Sequence[int], n_words: int
) -> list[float]:
    """Build the calibration features: log odds, log match count, log word count and intercept.

    Cosine similarity ignores magnitude, but one match in a long text is weaker evidence than five.
    """
    return [log_odds, np.log(sum(counts)), np.log(n_words), 1.0]


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights with L2 regularization towards 1 for the first feature and 0 for the rest."""
    identity = np.eye(features.shape[1])
    # Using an upper bound on the Hessian guarantees that each step improves the objective.
    inverse_hessian_bound = np.linalg.inv(features.T @ features / 4 + identity)
    weights = identity[0]
    for _ in range(500):
        weights = weights + inverse_hessian_bound @ (
            (labels - _sigmoid(features @ weights)) @ features + identity[0] - weights
        )
    return weights


def _sigmoid(value: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(value / 2)) / 2


def _extract_terms(texts: pa.Array) -> WordBatch:
    return WordBatch(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def _deduplicate_examples(
    scratch: Scratch, texts_df: DataFrame, labels: DataFrame
) -> Lookup:
    """Keep one ``doc_id`` per labelled text, weighted so that all rows with that id count once."""
    toxic = F.max((F.col("toxic").cast("int") == 1).cast("int")).alias("toxic")
    label_lookup = Lookup(scratch, labels.groupBy("doc_id").agg(toxic).dropna())
    hashes_df = texts_df.select("doc_id", F.xxhash64("text").alias("hash"))
    grouped_by_id = label_lookup.join(hashes_df, ["doc_id"], "inner").groupBy(
        "doc_id", "toxic"
    )
    weighted_df = grouped_by_id.agg(
        F.min("hash").alias("hash"), (1 / F.count("*")).alias("weight")
    )
    first_doc_aggs = [
        F.min("doc_id").alias("doc_id"),
        F.min_by("weight", "doc_id").alias("weight"),
    ]
    return Lookup(
        scratch, weighted_df.groupBy("hash").agg(*first_doc_aggs, toxic).drop("hash")
    )


def _downweight_near_duplicates(scratch: Scratch, labelled_df: DataFrame) -> DataFrame:
    """Rescale weights so that each cluster of toxic near-duplicates counts as one example."""
    toxic_df = scratch.save(
        labelled_df.where(F.col("toxic") == 1).select("doc_id", "text")
    )
    clusters_df = (
        find_near_duplicates(toxic_df, output=scratch)
        .select("doc_id", "component_id")
        .distinct()
    )
    cluster_sizes = Lookup(
        scratch, clusters_df.groupBy("component_id").count().where(F.col("count") > 1)
    )
    duplicate_counts = Lookup(
        scratch,
        cluster_sizes.join(clusters_df, ["component_id"], "inner").drop("component_id"),
    )
    weight = F.col("weight") / F.coalesce("count", F.lit(1))
    return (
        duplicate_counts.join(labelled_df, ["doc_id"])
        .withColumn("weight", weight)
        .drop("count")
    )


def _select_toxic_terms(
    scratch: Scratch, texts_df: DataFrame, examples: Lookup, options: ToxicityOptions
) -> pd.Index:
    """Return hashes of the terms that occur mostly in toxic examples and pass a significance test.

    Near-duplicates of a toxic text count once; otherwise all its rare words would appear toxic.
    """

    def count_examples_per_term(chunk: pa.RecordBatch) -> Columns:
        words = _extract_terms(chunk["text"])
        term_ids, terms = pd.factorize(words.hashes.view(np.int64))
        rows = np.repeat(np.arange(len(chunk)), words.counts)
        rows, term_ids = np.divmod(pd.unique(rows * len(terms) + term_ids), len(terms))
        weights, toxic = (chunk[name].to_numpy()[rows] for name in ("weight", "toxic"))
        return [
            terms,
            np.bincount(term_ids, weights),
            np.bincount(term_ids, weights * toxic),
        ]

    def log_likelihood_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    labelled_df = _downweight_near_duplicates(
        scratch, examples.select(texts_df, "doc_id")
    )
    weight = F.col("weight")
    [[n_examples, n_toxic]] = labelled_df.agg(
        F.sum(weight), F.sum(weight * F.col("toxic"))
    ).collect()
    base_rate = ((n_toxic or 0) + 1) / ((n_examples or 0) + 2)
    schema = "term long, n double, toxic double"
    partial_counts_df = map_chunks(
        labelled_df, count_examples_per_term, schema, size=4 * CHUNK_BYTES
    )
    counts_df = scratch.save(
        partial_counts_df.groupBy("term").sum("n", "toxic").toDF("term", "n", "toxic")
    )

    # Round so that an example's fractional weights sum to one regardless of summation order.
    n, toxic = F.round("n", 6), F.round("toxic", 6)
    # By the Chernoff bound, a log-likelihood ratio of e arises by chance with probability < exp(-e).
    log_likelihood_ratio = log_likelihood_term(
        toxic, n * base_rate
    ) + log_likelihood_term(n - toxic, n * (1 - base_rate))
    is_significant = (
        counts_df.count() * F.exp(-log_likelihood_ratio) <= options.chance_terms
    )
    candidates_df = counts_df.where(
        (toxic >= 2) & (toxic > max(base_rate, 0.5) * n) & is_significant
    )
    ranked = (
        candidates_df.withColumn("evidence", log_likelihood_ratio)
        .orderBy(F.desc("evidence"), "term")
        .toArrow()
    )
    # Terms that also occur in non-toxic examples must pass a cutoff at which the number of
    # selected terms is at least the expected number of false positives.
    expected_false_positives = counts_df.where(n >= 2).count() * np.exp(
        -ranked["evidence"].to_numpy()
    )
    ranks = np.arange(1, len(ranked) + 1)
    passes_cutoff = ranks <= ranks[ranks >= expected_false_positives].max(initial=0)
    is_toxic_only = ranked["n"].to_numpy() - ranked["toxic"].to_numpy() < 1e-6
    return pd.Index(ranked["term"].to_numpy()[passes_cutoff | is_toxic_only])


def _count_terms(texts_df: DataFrame, vocabulary: pd.Index) -> DataFrame:
    """Return each text's matched ``terms``, vocabulary indices (``numbers``) and ``counts``."""

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        words = _extract_terms(chunk["text"])
        term_ids = vocabulary.get_indexer(words.hashes.view(np.int64))
        matches = np.flatnonzero(term_ids >= 0)
        rows = np.searchsorted(words.bounds, matches, "right") - 1
        keys = rows * len(vocabulary) + term_ids[matches]
        _, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        starts, ends = (positions[matches[first_indices]] for positions in words.spans)
        terms = [
            words.data[start:end].tobytes()
            for start, end in zip(starts, ends, strict=True)
        ]
        offsets = np.searchsorted(rows[first_indices], np.arange(len(chunk) + 1))
        columns = (
            term_ids[matches[first_indices]],
            counts,
            pa.array(terms, pa.string()),
        )
        term_ids, counts, terms = (
            pa.ListArray.from_arrays(offsets, column) for column in columns
        )
        return [
            chunk["doc_id"],
            words.counts,
            term_ids,
            counts,
            pc.binary_join(terms, " "),
        ]

    schema = "doc_id long, n_words long, numbers array<long>, counts array<long>, terms string"
    return map_chunks(texts_df, count_terms, schema)


def _compute_idf(vectors_df: DataFrame, n_terms: int) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents, labelled or not."""
    doc_counts = (
        vectors_df.select(F.explode("numbers")).groupBy("col").count().toArrow()
    )
    doc_frequencies = np.bincount(
        *(column.to_numpy() for column in doc_counts.columns), n_terms
    )
    return 1 + np.log((1 + vectors_df.count()) / (1 + doc_frequencies))
