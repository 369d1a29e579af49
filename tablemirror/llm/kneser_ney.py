"""A sharded, interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

N-gram counts stay distributed across the cluster. Each shard holds all trigrams for its contexts
and the bigrams they back off to. To score a corpus, its trigrams are joined with the counts by
shard, and the log probabilities are summed per document.

Training texts are hash-partitioned into two folds, and each text is scored against the opposite
fold, so training texts and their duplicates score like unseen text. The folds share no counts, so
they are sharded separately and scored sequentially. Only one fold's counts are in task memory, and
only one fold's lookup trigrams are on disk, at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.arrays import (
    lengths_to_offsets,
    mix64,
    positions_within_runs,
    find_run_offsets,
    sum_runs,
)
from tablemirror.llm.frames import (
    Batches,
    Columns,
    map_batches,
    map_chunks,
    text_or_empty,
)
from tablemirror.llm.shards import (
    BLOCK_SCHEMA,
    sum_array_column,
    partition_by_shard,
    encode_block,
    sum_by_key,
    merge_partial_sums,
    unpack,
)
from tablemirror.llm.vocabulary import (
    START_TOKEN,
    VocabularyEntries,
    Vocabulary,
    build_vocabulary,
    get_token_shards,
)
from tablemirror.session import short_lived_shuffles, get_shuffle_partitions
from tablemirror.storage import Scratch

SHARD_TOKENS = 2_000_000

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_LOOKUPS_PER_COUNT = 4


def estimate_discounts(count_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    n = np.array(list(count_of_counts), float)
    if n.all():
        estimated = (
            np.arange(1, 4)
            - np.arange(2, 5) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        )
        if (estimated > 0).all():
            return np.array([0, *estimated])
    return np.array(FALLBACK_DISCOUNTS)


class NgramCounts:
    """Counts for one n-gram order, keyed by ``context * base + token`` and sorted by key."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray, base: int
    ):
        offsets = find_run_offsets(keys // base)
        totals = sum_runs(counts, offsets)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        self._base = base
        self._keys = _index(keys)
        self._contexts = _index(keys[offsets[:-1]] // base)
        # Append defaults for unseen n-grams and contexts, whose index lookups return -1.
        self._shares = np.append(
            (counts - ngram_discounts) / np.repeat(totals, np.diff(offsets)), 0.0
        )
        self._weights = np.append(
            sum_runs(ngram_discounts, offsets, float) / totals, 1.0
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each n-gram's conditional probability, interpolated with the lower order."""
        backoff_weights = self._weights[self._contexts.get_indexer(keys // self._base)]
        return (
            self._shares[self._keys.get_indexer(keys)]
            + backoff_weights * lower_order_probs
        )


class TrigramCounts:
    """Wraps :class:`NgramCounts` with dense context IDs, since three tokens may overflow a key."""

    def __init__(self, block: bytes, discounts: np.ndarray, base: int) -> None:
        contexts, last, counts = unpack(block)
        offsets = find_run_offsets(contexts)
        context_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self._base = base
        self._contexts = _index(contexts[offsets[:-1]])
        self._order = NgramCounts(context_ids * base + last, counts, discounts, base)

    def interpolate(
        self, contexts: np.ndarray, last: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each ``last`` token's probability, interpolated with the lower order."""
        context_ids = self._contexts.get_indexer(contexts)
        return self._order.interpolate(
            context_ids * self._base + last, lower_order_probs
        )


@dataclass(frozen=True)
class UnigramModel:
    """The lowest-order model. Its continuation counts are stored with the vocabulary.

    :param totals: the total continuation count per fold.
    :param floors: the probability of an unseen token per fold.
    """

    discount: np.ndarray
    totals: np.ndarray
    floors: np.ndarray

    def probabilities(self, fold: int, counts: np.ndarray) -> np.ndarray:
        """Return token probabilities from their ``counts`` of distinct predecessors in ``fold``."""
        discounted_counts = counts - self.discount[np.minimum(counts, 3)]
        return discounted_counts / np.maximum(self.totals, 1)[fold] + self.floors[fold]


class ShardPartitioner:
    """Assigns each trigram ``(first, middle, last)`` to a shard based on its context.

    To limit skew, each middle token gets a shard range proportional to its frequency, and the first
    token is hashed into that range. A word making up a third of the corpus spans a third of the
    shards. Each fold has ``count`` shards, with fold 1's numbered after fold 0's.
    """

    def __init__(self, vocabulary: Vocabulary, shard_tokens: int) -> None:
        if vocabulary.base > 2**31:
            raise OverflowError(
                "two tokens of this vocabulary do not fit into a 64-bit key"
            )
        self.base = vocabulary.base
        self.lane_tokens = _LOOKUPS_PER_COUNT * shard_tokens
        self.count = math.ceil(vocabulary.width / shard_tokens)
        self._size = math.ceil(vocabulary.width / self.count)

    def key(
        self, fold: np.ndarray | int, high_token: np.ndarray, low_token: np.ndarray
    ) -> np.ndarray:
        """Pack the fold and two tokens into a single integer key."""
        return (fold * self.base + high_token) * self.base + low_token

    def shard(
        self, entries: VocabularyEntries, first: np.ndarray, middle: np.ndarray
    ) -> np.ndarray:
        """Return each context's shard within its fold, given its two indices into ``entries``."""
        hash_fractions = (
            mix64(entries.tokens[first].view(np.uint64) + 1) >> 40
        ) / 2**24
        offsets = (entries.widths[middle] * hash_fractions).astype(np.int64)
        return (entries.starts[middle] + offsets) // self._size

    def stretch(
        self, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each middle token's inclusive shard range within a fold."""
        return starts // self._size, (starts + widths - 1) // self._size


@dataclass(frozen=True)
class NgramModel:
    """A trained model whose counts are read from the scratch directory used for training.

    :param shard_shares: each shard's token count per training document, averaged over the folds.
    """

    scratch: Scratch
    vocabulary: Vocabulary
    sharding: ShardPartitioner
    unigrams: UnigramModel
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    bigrams: DataFrame
    trigrams: DataFrame
    shard_shares: np.ndarray


def train_ngram_model(
    training_docs: DataFrame, scratch: Scratch, shard_tokens: int = SHARD_TOKENS
) -> NgramModel:
    """Train a trigram model on the full ``text`` of every row in ``training_docs``.

    Words that occur at least three times get their own token. Rarer words are grouped by shape.

    :param shard_tokens: limits memory use per task without affecting the model.
    """
    spark = training_docs.sparkSession
    texts = _assign_folds(training_docs)
    with short_lived_shuffles(spark):
        vocabulary = build_vocabulary(texts, scratch)
        partitioner = ShardPartitioner(vocabulary, shard_tokens)
        with Scratch(spark) as encoding_scratch:
            trigrams = scratch.save(
                _count_trigrams(texts, vocabulary, partitioner, encoding_scratch)
            )
        bigrams = scratch.save(_count_bigrams(trigrams, vocabulary, partitioner))
        unigrams = scratch.save(_count_unigrams(bigrams, vocabulary))

    shards, token_counts = (
        column.to_numpy() for column in trigrams["shard", "tokens"].toArrow().columns
    )
    tokens_per_shard = (
        np.bincount(shards % partitioner.count, token_counts, partitioner.count) / 2
    )
    return NgramModel(
        scratch,
        replace(vocabulary, blocks=unigrams),
        partitioner,
        _build_unigram_model(unigrams, vocabulary.size),
        estimate_discounts(sum_array_column(bigrams, "count_of_counts", 4)),
        estimate_discounts(sum_array_column(trigrams, "count_of_counts", 4)),
        bigrams,
        trigrams,
        tokens_per_shard / max(training_docs.count(), 1),
    )


def compute_perplexity(
    docs: DataFrame, model: NgramModel, key_col: str = "doc_id"
) -> DataFrame:
    """Compute per-word ``perplexity`` and ``n_words`` of ``text``, grouped by integer ``key_col``.

    Null keys and keys with no words are omitted. An out-of-vocabulary word gets the probability of
    its word shape, divided by the number of out-of-vocabulary words in training.
    Scoring runs eagerly, and the result is backed by the model's scratch directory.
    """
    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    # Replicate hot shards, with one task per replica. Each input partition uses a single replica
    # per shard, so its blocks do not shrink as the corpus grows.
    replica_counts = (
        model.shard_shares * docs.count() / model.sharding.lane_tokens
    ).astype(int) + 1
    texts = _assign_folds(
        docs.where(F.col(key_col).isNotNull()), F.col(key_col).cast("long")
    )

    def score_against_fold(fold: int) -> DataFrame:
        held_out = texts.where(F.col("fold") != fold).drop("fold")
        with short_lived_shuffles(spark), Scratch(spark) as encoding_scratch:
            return model.scratch.save(
                _compute_partial_losses(
                    held_out,
                    model,
                    fold,
                    replica_counts,
                    n_partitions,
                    encoding_scratch,
                )
            )

    def to_perplexity(
        _: int, keys: np.ndarray, loss: np.ndarray, n_words: np.ndarray
    ) -> list[Columns]:
        return [[keys, np.exp(loss / n_words / 1000), n_words]]

    partial_losses = score_against_fold(0).union(score_against_fold(1))
    return sum_by_key(
        partial_losses,
        n_partitions,
        to_perplexity,
        f"{key_col} long, perplexity double, n_words long",
    )


def _compute_partial_losses(
    texts: DataFrame,
    model: NgramModel,
    fold: int,
    replica_counts: np.ndarray,
    n_partitions: int,
    scratch: Scratch,
) -> DataFrame:
    """Score texts against ``fold``, returning blocks of partial loss and word totals per key."""
    partitioner = model.sharding
    unigrams = model.unigrams
    local_vocabulary = model.vocabulary.copy
    discounts_by_order = {2: model.bigram_discounts, 3: model.trigram_discounts}
    oov_penalty = math.log(max(model.vocabulary.rare_words, 1))
    replica_offsets = lengths_to_offsets(replica_counts)

    def build_lookups(
        entries: VocabularyEntries,
        last: np.ndarray,
        n_words: np.ndarray,
        keys: np.ndarray,
    ) -> Columns:
        first, middle = _contexts(entries, last, n_words)
        shards = partitioner.shard(entries, first, middle)
        replica_ids = (
            replica_offsets[:-1] + TaskContext.get().partitionId() % replica_counts
        )[shards]
        tokens = (entries.tokens[indices] for indices in (first, middle, last))
        # Attach each last token's count if tasks have no local copy of the vocabulary.
        count_columns = [] if local_vocabulary else [entries.values[fold, last]]
        return partition_by_shard(
            replica_ids, np.repeat(keys, n_words), *tokens, *count_columns
        )

    def iter_losses(batches: Batches) -> Iterable[list[np.ndarray]]:
        if local_vocabulary:
            counts = np.zeros(partitioner.base, np.int64)
            for tokens, _, _, _, *counts_by_fold in map(unpack, local_vocabulary):
                counts[tokens] = counts_by_fold[fold]
        # Blocks of the same order have disjoint contexts, and lookup misses pass through unchanged.
        bigrams, trigrams = [], []
        for batch in batches:
            for order, block in zip(
                batch["order"].to_pylist(), batch["block"], strict=True
            ):
                if order == 3:
                    trigrams.append(
                        TrigramCounts(
                            block.as_py(), discounts_by_order[3], partitioner.base
                        )
                    )
                    continue
                if order == 2:
                    bigrams.append(
                        NgramCounts(
                            *unpack(block.as_py()),
                            discounts_by_order[2],
                            partitioner.base,
                        )
                    )
                    continue
                keys, first, middle, last, *count_columns = unpack(block.as_py())
                probs = unigrams.probabilities(
                    fold, counts[last] if local_vocabulary else count_columns[0]
                )
                for table in bigrams:
                    probs = table.interpolate(
                        partitioner.key(fold, middle, last), probs
                    )
                for table in trigrams:
                    probs = table.interpolate(
                        partitioner.key(fold, middle, first), last, probs
                    )
                # Use integer thousandths so the sum does not depend on aggregation order.
                loss = np.rint(
                    1000 * (oov_penalty * (last < START_TOKEN) - np.log(probs))
                ).astype(int)
                offsets = find_run_offsets(keys)
                yield [keys[offsets[:-1]], sum_runs(loss, offsets), np.diff(offsets)]

    def score_partition(batches: Batches) -> Iterable[Columns]:
        if totals := merge_partial_sums(iter_losses(batches)):
            yield partition_by_shard(
                mix64(totals[0].view(np.uint64)) % n_partitions, *totals
            )

    def replicate_counts(counts: DataFrame, order: int) -> DataFrame:
        starts = F.lit(replica_offsets.astype(np.int32))
        shard = F.col("shard") % partitioner.count
        replica_ids = F.explode(F.sequence(starts[shard], starts[shard + 1] - 1))
        in_fold = F.col("shard").between(
            fold * partitioner.count, (fold + 1) * partitioner.count - 1
        )
        return counts.where(in_fold).select(replica_ids, "block", F.lit(order))

    lookups = model.vocabulary.map_texts(
        texts, build_lookups, BLOCK_SCHEMA, scratch
    ).withColumn("order", F.lit(0))
    combined = lookups.union(replicate_counts(model.bigrams, 2)).union(
        replicate_counts(model.trigrams, 3)
    )
    partitioned = combined.repartitionById(int(replica_offsets[-1]), "shard")
    return map_batches(
        partitioned.sortWithinPartitions(F.desc("order")), score_partition, BLOCK_SCHEMA
    )


def _index(keys: np.ndarray) -> pd.Index:
    """Index unique, sorted ``keys``, avoiding a hash table when they are consecutive from 0."""
    is_range = len(keys) and keys[0] == 0 and keys[-1] == len(keys) - 1
    return pd.RangeIndex(len(keys)) if is_range else pd.Index(keys, copy=False)


def _assign_folds(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        text_or_empty(), F.pmod(F.xxhash64("text"), F.lit(2)).alias("fold"), *extra_cols
    )


def _contexts(
    entries: VocabularyEntries, last: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Return the first and middle entry indices of the trigram ending at each word."""
    positions = positions_within_runs(n_words)
    return [
        np.where(positions < lag, entries.opening, np.roll(last, lag)) for lag in (2, 1)
    ]


def _count_trigrams(
    texts: DataFrame,
    vocabulary: Vocabulary,
    partitioner: ShardPartitioner,
    scratch: Scratch,
) -> DataFrame:
    """Return one block per shard with ``(fold, middle, first)`` keys, last tokens and counts."""

    def count_batch(
        entries: VocabularyEntries,
        last: np.ndarray,
        n_words: np.ndarray,
        doc_folds: np.ndarray,
    ) -> Columns:
        (first, middle), tokens = _contexts(entries, last, n_words), entries.tokens
        folds = np.repeat(doc_folds, n_words)
        contexts = partitioner.key(folds, tokens[middle], tokens[first])
        shards = folds * partitioner.count + partitioner.shard(entries, first, middle)
        occurrences = [contexts, tokens[last], shards, np.ones_like(last)]
        *keys, shard_sums, counts = merge_partial_sums([occurrences], n_keys=2)
        return partition_by_shard(shard_sums // counts, *keys, counts)

    def encode_shard(
        shard: int, keys: np.ndarray, last: np.ndarray, counts: np.ndarray
    ) -> list[Columns]:
        return [
            [
                [shard],
                [encode_block(keys, last, counts)],
                [_count_of_counts(counts)],
                [counts.sum()],
            ]
        ]

    blocks = vocabulary.map_texts(texts, count_batch, BLOCK_SCHEMA, scratch)
    schema = f"{BLOCK_SCHEMA}, count_of_counts array<long>, tokens long"
    return sum_by_key(blocks, 2 * partitioner.count, encode_shard, schema, n_keys=2)


def _find_multi_shard_tokens(
    vocabulary: Vocabulary, partitioner: ShardPartitioner
) -> list[np.ndarray]:
    """Return tokens spanning multiple shards (at most one per shard) and their shard ranges."""

    def find_in_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens, _, starts, widths = np.hstack(
            [unpack(block.as_py()) for block in chunk["block"]]
        )
        first_shards, last_shards = partitioner.stretch(starts, widths)
        return [
            column[first_shards < last_shards]
            for column in (tokens, first_shards, last_shards)
        ]

    schema = "token long, first long, last long"
    shard_ranges = map_chunks(
        vocabulary.blocks, find_in_chunk, schema, column="block"
    ).toArrow()
    return [column.to_numpy() for column in shard_ranges.columns]


def _count_bigrams(
    trigrams: DataFrame, vocabulary: Vocabulary, partitioner: ShardPartitioner
) -> DataFrame:
    """Return per-shard blocks of ``(fold, middle, last)`` keys and their continuation counts.

    Counts are aggregated in the middle token's first shard, then replicated to its other shards.
    Filter on ``is_home`` to get each bigram exactly once.
    """
    base = partitioner.base
    multi_shard_tokens, first_shards, last_shards = _find_multi_shard_tokens(
        vocabulary, partitioner
    )

    def get_fold_offset(shard: int) -> int:
        return shard - shard % partitioner.count

    def count_continuations(batches: Batches) -> Iterable[Columns]:
        for batch in batches:
            for shard, block in zip(
                batch["shard"].to_pylist(), batch["block"], strict=True
            ):
                contexts, last, _ = unpack(block.as_py())
                bigram_keys, counts = np.unique(
                    contexts // base * base + last, return_counts=True
                )
                indices = pd.Index(multi_shard_tokens).get_indexer(
                    bigram_keys // base % base
                )
                home_shards = np.append(get_fold_offset(shard) + first_shards, shard)
                yield partition_by_shard(home_shards[indices], bigram_keys, counts)

    def encode_and_replicate(
        home_shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterable[Columns]:
        yield [
            [home_shard],
            [encode_block(keys, counts)],
            [_count_of_counts(counts)],
            [True],
        ]
        for i in np.flatnonzero(
            get_fold_offset(home_shard) + first_shards == home_shard
        ):
            is_replicated = keys // base % base == multi_shard_tokens[i]
            replica_block = encode_block(keys[is_replicated], counts[is_replicated])
            for shard in range(
                home_shard + 1, get_fold_offset(home_shard) + last_shards[i] + 1
            ):
                yield [[shard], [replica_block], [[]], [False]]

    blocks = map_batches(
        trigrams.select("shard", "block"), count_continuations, BLOCK_SCHEMA
    )
    schema = f"{BLOCK_SCHEMA}, count_of_counts array<long>, is_home boolean"
    return sum_by_key(blocks, 2 * partitioner.count, encode_and_replicate, schema)


def _count_unigrams(bigrams: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the vocabulary blocks with a continuation count column appended for each fold."""
    base = vocabulary.base
    n_shards = vocabulary.n_shards

    # Each side zero-fills the other's columns, so summing by token is equivalent to a join.
    def count_continuations(chunk: pa.RecordBatch) -> Columns:
        keys = np.concatenate([unpack(block.as_py())[0] for block in chunk["block"]])
        fold = keys // base**2
        tokens, *counts = merge_partial_sums([[keys % base, 1 - fold, fold]])
        return partition_by_shard(
            get_token_shards(tokens, n_shards), tokens, *[0 * tokens] * 3, *counts
        )

    def append_zero_counts(chunk: pa.RecordBatch) -> Columns:
        blocks = (unpack(block.as_py()) for block in chunk["block"])
        return [
            chunk["shard"],
            [encode_block(*columns, *[0 * columns[0]] * 2) for columns in blocks],
        ]

    def encode_shard(shard: int, *columns: np.ndarray) -> list[Columns]:
        counts = np.array(columns[-2:])
        histograms = np.ravel(
            [
                np.bincount(np.minimum(fold_counts, 5), minlength=6)
                for fold_counts in counts
            ]
        )
        return [
            [
                [shard],
                [encode_block(*columns)],
                [np.append(histograms, counts.sum(axis=1))],
            ]
        ]

    partial_counts = map_chunks(
        bigrams.where("is_home").select("block"),
        count_continuations,
        BLOCK_SCHEMA,
        "block",
    )
    blocks = partial_counts.union(
        map_chunks(vocabulary.blocks, append_zero_counts, BLOCK_SCHEMA, "block")
    )
    return sum_by_key(
        blocks, n_shards, encode_shard, f"{BLOCK_SCHEMA}, summary array<long>"
    )


def _build_unigram_model(unigrams: DataFrame, vocabulary_size: int) -> UnigramModel:
    histograms, totals = np.split(sum_array_column(unigrams, "summary", 14), [12])
    histograms = histograms.reshape(2, 6)
    discounts = estimate_discounts(histograms.sum(axis=0)[1:5])
    discount_mass = histograms @ discounts[np.minimum(np.arange(6), 3)]
    backoff_weights = np.where(totals > 0, discount_mass / np.maximum(totals, 1), 1.0)
    return UnigramModel(discounts, totals, backoff_weights / vocabulary_size)


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
