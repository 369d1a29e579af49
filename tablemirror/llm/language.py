"""Language identification using averaged embeddings of hashed subwords (Joulin et al., 2017).

Spark extracts features from a bounded sample, and the model is fitted by stochastic gradient
descent. Its size is fixed by ``NUM_BUCKETS`` and ``EMBEDDING_DIM``, so every task gets a copy and
prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.arrays import to_list_array
from tablemirror.llm.frames import (
    Columns,
    id_and_text,
    map_chunks,
    deterministic_uniform,
)

UNDETERMINED = "und"
NUM_BUCKETS = 2**16
EMBEDDING_DIM = 16
MAX_EXAMPLES = 4_000

_LETTER_PATTERN = r"\p{L}"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_EXCERPT_WORDS = (1, 3, 12)
_CALIBRATION_MODULUS = 5


class SubwordBag(NamedTuple):
    """A text's subword hash buckets and the number of subwords in each."""

    buckets: np.ndarray
    counts: np.ndarray

    def shares(self) -> np.ndarray:
        """Return normalized counts, used as weights when averaging subword embeddings."""
        return (self.counts / max(self.counts.sum(), 1)).astype(np.float32)


def subwords(text: bytes) -> SubwordBag:
    """Hash each word's byte n-grams of length 2 to 4, using spaces as word boundary markers."""
    data = np.frombuffer(
        b" " + text.translate(_WHITESPACE_TO_SPACE) + b" ", np.uint8
    ).astype(np.uint32)
    in_word = data != ord(" ")
    bigrams = data[:-1] << 8 | data[1:]
    trigrams = bigrams[:-1] << 8 | data[2:]
    fourgrams = trigrams[:-1] << 8 | data[3:]
    in_word_masks = [
        in_word[:-1] | in_word[1:],
        in_word[1:-1],
        in_word[1:-2] & in_word[2:-1],
    ]
    ngrams = np.concatenate([bigrams, trigrams, fourgrams]).compress(
        np.concatenate(in_word_masks)
    )
    return SubwordBag(
        *np.unique(
            ngrams * np.uint32(0x9E3779B1) // (2**32 // NUM_BUCKETS), return_counts=True
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with subword embeddings, a softmax layer and calibration parameters.

    :param sharpness: scales the logits of a text with ``n`` subwords by
        ``sharpness * n ** length_power``, since an average over few subwords is less reliable.
    :param min_score: predictions below this probability are rejected.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.5

    def logits(self, bags: Sequence[SubwordBag]) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword count for each text."""
        mean_embeddings = [
            bag.shares() @ self.embeddings.take(bag.buckets, axis=0) for bag in bags
        ]
        return np.array(mean_embeddings) @ self.output, np.array(
            [bag.counts.sum() for bag in bags]
        )

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits * self.sharpness * n_subwords[:, None] ** self.length_power
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 3,
    target_precision: float = 0.99,
) -> LanguageModel:
    """Train a classifier on the full ``text`` and ``lang`` of up to ``max_examples`` documents.

    The sample is balanced across languages and deduplicated. Rows with a null ``lang`` or no
    letters are ignored. Every fifth document per language is held out to calibrate the scores
    and choose the score threshold that achieves ``target_precision``.
    """
    sample = _sample_examples(labelled_docs, max_examples)
    languages = sorted(set(sample["lang"].to_pylist()))
    train_set, calibration_set = [], []
    for label, language in enumerate(languages):
        rows = sample.filter(pc.equal(sample["lang"], language))
        for row_number, features in enumerate(
            zip(rows["buckets"], rows["counts"], strict=True), 1
        ):
            split = train_set if row_number % _CALIBRATION_MODULUS else calibration_set
            for buckets, counts in zip(*features, strict=True):
                split.append(
                    (
                        SubwordBag(buckets.values.to_numpy(), counts.values.to_numpy()),
                        label,
                    )
                )
    model = _fit(languages, train_set, epochs)
    return (
        _calibrate(model, calibration_set, target_precision)
        if calibration_set
        else model
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, predicted ``language``, ``score`` and a ``rejected`` flag for each row.

    The full text is the only input to the model. Low-confidence predictions are marked rejected.
    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. Duplicate rows and null IDs are preserved.
    """

    def predict(chunk: pa.RecordBatch) -> Columns:
        languages = np.full(len(chunk), UNDETERMINED, object)
        scores = np.zeros(len(chunk))
        has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
        if model.languages and has_letter.any():
            bags = [
                subwords(text)
                for text in _to_lowercase_bytes(chunk["text"].filter(has_letter))
            ]
            probs = model.probabilities(*model.logits(bags))
            languages[has_letter] = np.array(model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = probs.max(axis=1).round(6)
        return [chunk["doc_id"], languages, scores, scores < model.min_score]

    texts = id_and_text(docs).withColumn(
        "has_letter", F.col("text").rlike(_LETTER_PATTERN)
    )
    schema = "doc_id long, language string, score double, rejected boolean"
    return map_chunks(texts, predict, schema)


def _sample_examples(labelled_docs: DataFrame, max_examples: int) -> pa.Table:
    """Extract subword features from sampled texts and from excerpts that simulate short texts."""

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        bags = []
        for text in _to_lowercase_bytes(chunk["text"]):
            words = text.split()
            starts = np.random.default_rng(len(text)).integers(
                len(words), size=len(_EXCERPT_WORDS)
            )
            excerpts = [
                words[start : start + n]
                for start, n in zip(starts, _EXCERPT_WORDS, strict=True)
            ]
            bags += map(subwords, [text, *map(b" ".join, excerpts)])
        offsets = np.arange(0, len(bags) + 1, len(_EXCERPT_WORDS) + 1)
        fields = [to_list_array(field, np.int32) for field in zip(*bags, strict=True)]
        nested_fields = [pa.ListArray.from_arrays(offsets, field) for field in fields]
        return [chunk["lang"], chunk["place"], *nested_fields]

    valid_docs = labelled_docs.select("lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = valid_docs.groupBy("lang").count().collect()
    count_by_lang = F.create_map(
        *[F.lit(value) for row in lang_counts for value in row]
    )
    # Approximate each row's rank in a random ordering of the rows for its language.
    approx_rank = (
        deterministic_uniform("text")
        * count_by_lang.cast("map<string, long>")[F.col("lang")]
    )
    sampled = valid_docs.withColumn("place", approx_rank).filter(
        F.col("place") * len(lang_counts) < max_examples
    )
    schema = (
        "lang string, place double, buckets array<array<int>>, counts array<array<int>>"
    )
    features = map_chunks(
        sampled.filter(F.col("text").rlike(_LETTER_PATTERN)).distinct(),
        extract_features,
        schema,
    )
    return features.orderBy("place", "lang").limit(max_examples).toArrow()


def _fit(
    languages: list[str], examples: list[tuple[SubwordBag, int]], epochs: int
) -> LanguageModel:
    rng = np.random.default_rng(0)
    embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
    ).astype(np.float32)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        bag, label = examples[example_index]
        weights = bag.shares()
        vectors = embeddings.take(bag.buckets, axis=0)
        mean_embedding = weights @ vectors
        error = _softmax(mean_embedding @ output_weights)
        error[label] -= 1
        error *= 1 - step / len(order)
        # Divide by the squared norm so the mean embedding's update is independent of text length.
        embeddings[bag.buckets] = vectors - np.outer(
            weights / (weights @ weights), 0.5 * output_weights @ error
        )
        output_weights -= 0.02 * np.outer(mean_embedding, error)
    return LanguageModel(languages, embeddings, output_weights)


def _calibrate(
    model: LanguageModel,
    examples: list[tuple[SubwordBag, int]],
    target_precision: float,
) -> LanguageModel:
    bags, labels = zip(*examples, strict=True)
    logits_and_counts = model.logits(bags)

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(*logits_and_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(np.maximum(label_probs, 1e-6)).mean()

    grid = product(np.geomspace(0.05, 4, 20), np.linspace(0, 0.5, 6))
    model = min(
        (replace(model, sharpness=s, length_power=p) for s, p in grid), key=log_loss
    )
    probs = model.probabilities(*logits_and_counts)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == labels)[confidence_order]
    meets_precision = np.cumsum(is_correct) >= target_precision * np.arange(
        1, len(is_correct) + 1
    )
    valid_thresholds = probs.max(axis=1)[confidence_order][meets_precision]
    return replace(
        model, min_score=float(valid_thresholds.min(initial=target_precision))
    )


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
