"""Pipeline that turns raw documents into packed training sequences.

``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` processes the ``documents`` table in a corpus
directory and writes the packed chunks as Parquet. The ``labels`` table identifies the high-quality
reference documents.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror import Scratch, build_session
from tablemirror.llm.near_duplicates import drop_near_duplicates
from tablemirror.llm.packing import pack
from tablemirror.llm.quality import filter_by_quality
from tablemirror.llm.queries import read, build_training_chunks, read_high_quality_ids
from tablemirror.llm.rules import keep_passing
from tablemirror.llm.secrets import redact_secrets


def filter_by_perplexity(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no words or high perplexity against their language's reference text."""
    return filter_by_quality(docs, read_high_quality_ids(spark, sf_dir))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or have too many symbols, capitals or digits."""
    return keep_passing(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, treating null text as empty, and pack the chunks into sequences."""
    return pack(build_training_chunks(docs))


STAGES = [
    ("quality_classifier", filter_by_perplexity),
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each output to shared storage.

    Intermediate outputs are cleaned up; only the final one is retained.
    """
    docs = read(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return Scratch(spark).save(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
