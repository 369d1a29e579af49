"""Score document quality by perplexity under an n-gram model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.frames import Lookup
from tablemirror.llm.kneser_ney import (
    SHARD_TOKENS,
    compute_perplexity,
    train_ngram_model,
)
from tablemirror.operators.joins import lookup_join
from tablemirror.storage import Scratch


@dataclass(frozen=True)
class QualityOptions:
    """Settings for perplexity-based quality filtering.

    Each language's threshold is ``tolerance`` times the ``quantile`` of its trusted documents'
    adjusted perplexity. The tolerance avoids rejecting normal text when there are too few trusted
    documents to estimate the quantile reliably.
    ``shard_tokens`` is passed to :func:`~tablemirror.llm.kneser_ney.train_ngram_model`.

    :param prior_words: one rare word can inflate a short text's perplexity, so each text is scored
        as if it had this many extra words at the median perplexity of its language's trusted
        documents.
    """

    quantile: float = 0.99
    tolerance: float = 2.0
    prior_words: int = 20
    shard_tokens: int = SHARD_TOKENS


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Score each row by perplexity and flag whether it passes the quality filter.

    The result includes ``doc_id``, ``lang``, ``trusted``, ``perplexity`` and ``n_words``.
    The model is trained on all documents whose ``doc_id`` is in ``trusted_ids``. A document is
    ``kept`` if its perplexity, ``adjusted`` for length, is at most the ``threshold`` for its
    ``lang``. A null ``lang`` is treated as its own language.

    Languages without trusted text have no threshold, so their documents are kept. Texts without
    words have no perplexity and are rejected. Rows sharing a ``doc_id`` are scored together, and
    rows with a null ``doc_id`` are keyed by their text.
    """
    return _score_documents(docs, trusted_ids, options).drop("key")


def filter_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as kept."""
    rejected_keys = (
        _score_documents(docs, trusted_ids, options)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    keyed = docs.select(F.struct("*").alias("row"), _key())
    return (
        Lookup(Scratch(docs.sparkSession), rejected_keys)
        .sift(keyed, "key", "anti")
        .select("row.*")
    )


def _key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key")


def _score_documents(
    docs: DataFrame, trusted_ids: DataFrame, options: QualityOptions
) -> DataFrame:
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "lang", "text", _key())
    with Scratch(spark) as scratch:
        trusted_flags = (
            trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
        )
        trusted_lookup = Lookup(scratch, trusted_flags)
        training_docs = trusted_lookup.select(keyed.select("doc_id", "text"), "doc_id")
        model = train_ngram_model(training_docs, scratch, options.shard_tokens)
        flagged = trusted_lookup.join(keyed.drop("text"), ["doc_id"]).fillna(
            {"trusted": False}
        )
        scored = scratch.save(
            lookup_join(flagged, compute_perplexity(keyed, model, "key"), ["key"])
        )

        perplexity = F.col("perplexity")
        adjusted = F.col("adjusted")
        baseline = F.col("level")
        weight = F.col("n_words") / (F.col("n_words") + options.prior_words)
        smoothed = F.coalesce(
            baseline * F.pow(perplexity / baseline, weight), perplexity
        )
        with_adjusted = _add_trusted_quantile(
            scratch, scored, perplexity, 0.5
        ).withColumn("adjusted", smoothed)
        with_quantile = _add_trusted_quantile(
            scratch, with_adjusted.drop("level"), adjusted, options.quantile
        )
        threshold = options.tolerance * baseline
        is_kept = F.coalesce(adjusted <= threshold, adjusted.isNotNull())
        result = with_quantile.withColumns(
            {"threshold": threshold, "kept": is_kept}
        ).drop("level")
        return Scratch(spark).save(result)


def _add_trusted_quantile(
    scratch: Scratch, df: DataFrame, value: Column, quantile: float
) -> DataFrame:
    """Add ``level``, the ``quantile`` of ``value`` over the trusted rows of the same language."""
    # Rounding perplexities to 1% keeps cardinality low, so the exact quantile needs little memory.
    quantile_expr = F.exp(F.percentile(F.round(F.log(value), 2), quantile)).alias(
        "level"
    )
    lang_quantiles = df.filter("trusted").groupBy("lang").agg(quantile_expr)
    return Lookup(scratch, lang_quantiles).join(df, ["lang"], nulls_match=True)
