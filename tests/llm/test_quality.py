import math
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemirror.llm.arrays import WordBatch
from tablemirror.llm.kneser_ney import (
    NgramCounts,
    TrigramCounts,
    estimate_discounts,
    compute_perplexity,
    train_ngram_model,
)
from tablemirror.llm.quality import score_quality, filter_by_quality
from tablemirror.llm.queries import compute_quality_scores, read
from tablemirror.llm.shards import encode_block, unpack
from tablemirror.llm.vocabulary import N_WORD_SHAPES, START_TOKEN, _compute_word_keys
from tablemirror.session import SHUFFLE_CLEANUP_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, tokenize_words
from tests.support import to_multiset


def reference_perplexities(texts, folds):
    """Compute perplexities token by token with a dictionary-based Kneser-Ney reference model."""
    word_counts = Counter(
        word for text in texts.values() for word in tokenize_words(text)
    )
    vocab = {
        word: n
        for n, word in enumerate(
            (w for w in word_counts if word_counts[w] >= 3), N_WORD_SHAPES
        )
    }
    shapes = dict(
        zip(
            word_counts,
            _compute_word_keys(WordBatch(pa.array(list(word_counts)))) % N_WORD_SHAPES,
            strict=True,
        )
    )
    n_rare_words = len(word_counts) - len(vocab)
    trigrams = {}
    for doc_id, text in texts.items():
        tokens = [
            START_TOKEN,
            START_TOKEN,
            *(vocab.get(word, shapes[word]) for word in tokenize_words(text)),
        ]
        trigrams[doc_id] = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts_by_order = [
        Counter((folds[n], *ngram) for n in texts for ngram in trigrams[n])
    ]
    for _ in range(2):
        counts_by_order.insert(
            0, Counter((fold, *suffix) for fold, _, *suffix in counts_by_order[0])
        )
    discounts = [
        estimate_discounts(list(counts.values()).count(n) for n in (1, 2, 3, 4))
        for counts in counts_by_order
    ]
    counts_by_context = defaultdict(dict)
    for counts in counts_by_order:
        for (*context, token), count in counts.items():
            counts_by_context[tuple(context)][token] = count

    def compute_probability(fold, ngram):
        if not ngram:
            return 1 / (N_WORD_SHAPES + len(vocab))
        token_counts = counts_by_context[(fold, *ngram[:-1])]
        backoff_prob = compute_probability(fold, ngram[1:])
        if not token_counts:
            return backoff_prob
        count = token_counts.get(ngram[-1], 0)
        discount = discounts[len(ngram) - 1]
        backoff_mass = sum(discount[min(n, 3)] for n in token_counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            token_counts.values()
        )

    def compute_loss(fold, ngram):
        return -math.log(
            compute_probability(fold, ngram)
            / (n_rare_words if ngram[-1] < START_TOKEN else 1)
        )

    return {
        n: math.exp(
            np.mean([compute_loss(1 - folds[n], ngram) for ngram in trigrams[n]])
        )
        for n in texts
    }


@pytest.mark.parametrize(
    "shard_tokens, copied", [(10**6, True), (700, True), (700, False)]
)
def test_sharded_perplexities_match_reference(
    spark, scratch, request, shard_tokens, copied
):
    if not copied:
        request.getfixturevalue("no_broadcasts")
    # Skew the data: one word makes up a third of the text, so it spans several small shards.
    texts = {n: prose(n, 60).replace("\n", " ka ka ka ka ka ka ") for n in range(60)}
    docs = documents(spark, texts.items())
    model = train_ngram_model(docs, scratch, shard_tokens=shard_tokens)
    assert bool(model.vocabulary.copy) == copied and model.vocabulary.rare_words
    folds = dict(docs.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(2))).collect())
    expected = reference_perplexities(texts, folds)
    # Replicate the corpus ten times so that a small shard's lookups must be split across tasks.
    replicated_docs = documents(
        spark, [(n, texts[n % 60]) for n in range(600)]
    ).repartition(3, "doc_id")
    expected = {n: expected[n % 60] for n in range(600)}
    scored_rows = compute_perplexity(replicated_docs, model).collect()
    assert {row.doc_id: row.perplexity for row in scored_rows} == pytest.approx(
        expected, rel=5e-4
    )
    assert all(
        row.n_words == len(tokenize_words(texts[row.doc_id % 60]))
        for row in scored_rows
    )
    n_tokens = model.vocabulary.width - model.vocabulary.size
    assert n_tokens == sum(len(tokenize_words(t)) for t in texts.values())


def test_words_seen_at_least_three_times_have_lower_perplexity_than_unknown_words(
    spark, scratch
):
    # Synthetic words with the same shape: 12,000 occur in all 24 texts and 2,400 occur once.
    words = [f"w{n:05}" for n in range(14_400)]
    texts = [" ".join(words[:12_000] + words[12_000 + n :: 24]) for n in range(24)]
    model = train_ngram_model(documents(spark, enumerate(texts)), scratch)
    known_texts = [
        " ".join(words[start : start + 10]) for start in range(0, 12_000, 10)
    ]
    unknown_text = " ".join(f"w{n}" for n in range(90_000, 90_010))
    scored_df = compute_perplexity(
        documents(spark, enumerate([unknown_text, *known_texts])), model
    )
    unknown_perplexity, *known_perplexities = (
        row.perplexity for row in sorted(scored_df.collect())
    )
    assert max(known_perplexities) < unknown_perplexity / 100


def test_shards_trigrams_by_fold_and_cleans_up_shuffle_files(spark, scratch):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    def get_new_shuffle_bytes():
        try:
            return sum(
                file.stat().st_size for file in list_shuffle_files() - existing_files
            )
        except FileNotFoundError:
            return get_new_shuffle_bytes()

    existing_files = list_shuffle_files()
    docs = documents(spark, [(n, prose(n, 1_000)) for n in range(40)])
    model = train_ngram_model(docs, scratch)
    compute_perplexity(docs, model)
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while get_new_shuffle_bytes() >= 40_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_new_shuffle_bytes() < 40_000
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    contexts = [unpack(row.block)[0] for row in sorted(model.trigrams.collect())]
    assert [set(keys // model.sharding.base**2) for keys in contexts] == [{0}, {1}]


def test_trigram_keys_do_not_collide_with_billion_token_vocabulary():
    base, discount = 2**30, np.array([0, 0.5, 1, 1.5])
    contexts = np.array([0, 2**34, 2 * base**2 - 1])
    last_tokens = np.full(3, base - 1)
    counts = TrigramCounts(
        encode_block(contexts[1:], last_tokens[1:], np.array([1, 6])), discount, base
    )
    assert counts.interpolate(contexts, last_tokens, 0.1) == pytest.approx(
        [0.1, 0.55, 0.775]
    )


def test_discounts_and_total_probability():
    discounts = estimate_discounts([100, 50, 30, 20])
    assert discounts == pytest.approx([0, 0.5, 1.1, 3 - 4 / 3])
    counts = NgramCounts(
        np.array([10, 12, 13, 31]), np.array([1, 2, 9, 4]), discounts, base=10
    )
    assert counts.interpolate(np.arange(40), 0.1).reshape(4, 10).sum(
        axis=1
    ) == pytest.approx(1)


@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2)))
def test_block_encoding_round_trips(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack(encode_block(*columns)), columns)


def test_each_language_has_its_own_threshold(spark, no_broadcasts):
    languages = ["aa"] * 150 + ["bb"] * 30
    rows = [
        (n, prose(n, 120, language), language)
        for n, language in enumerate(languages * 2)
    ]
    # Deliberately corrupted text.
    noisy_text = prose(1).replace(" ", "### ")
    rows += [
        (1_000, noisy_text, "aa"),
        (1_001, prose(2, 120, "bb").upper(), "bb"),
        (1_002, noisy_text, "cc"),
    ]
    scored_rows = score_quality(
        documents(spark, rows), spark.range(180).toDF("doc_id")
    ).collect()
    assert {row.doc_id for row in scored_rows if not row.kept} == {1_000, 1_001}
    thresholds = {row.lang: row.threshold for row in scored_rows}
    assert thresholds["aa"] < thresholds["bb"] and thresholds["cc"] is None


def test_keeps_short_text_with_one_rare_word(spark):
    rows = [(n, prose(n), "aa") for n in range(100)]
    # The same synthetic unknown word occurs once in a short text and repeatedly in a long one.
    rows += [(1_000, "ka Xq7!", "aa"), (1_001, "ka Xq7! " * 60, "aa")]
    scored_df = score_quality(documents(spark, rows), spark.range(100).toDF("doc_id"))
    short_doc, long_doc = sorted(scored_df.filter("NOT trusted").collect())
    assert (
        short_doc.adjusted < short_doc.threshold < short_doc.perplexity
        and short_doc.kept
    )
    assert (
        long_doc.threshold < long_doc.adjusted < long_doc.perplexity
        and not long_doc.kept
    )


def test_keeps_high_quality_and_drops_low_quality_corpus_documents(spark, given_export):
    scored_df = compute_quality_scores(spark, given_export).join(
        read(spark, given_export, "labels"), "doc_id"
    )
    retention_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.5


def test_scores_edge_case_rows(odd_docs):
    rows = score_quality(odd_docs, odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert to_multiset(r[:1] for r in rows if r.perplexity is None) == to_multiset(
        [(1,), (2,), (3,), (None,)]
    )
    assert (
        len({row.perplexity for row in rows if row.doc_id in (7, 8) and row.kept}) == 1
    )


def test_drops_only_blank_texts_without_trusted_documents(odd_docs, no_docs):
    expected = [row for row in odd_docs.collect() if tokenize_words(row.text)]
    assert to_multiset(filter_by_quality(odd_docs, no_docs)) == to_multiset(expected)
    assert score_quality(no_docs, no_docs).collect() == []
