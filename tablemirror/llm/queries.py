"""Predefined jobs over a corpus directory. Each job takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of them, and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.llm import measures
from tablemirror.llm.extraction import extract_main_text
from tablemirror.llm.language import identify_language, train_language_model
from tablemirror.llm.near_duplicates import find_near_duplicates
from tablemirror.llm.packing import pack
from tablemirror.llm.quality import score_quality
from tablemirror.llm.rules import apply_rules
from tablemirror.llm.secrets import SECRET_PATTERNS, ScanOptions, scan_secrets
from tablemirror.llm.segmentation import encode_n_best
from tablemirror.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from tablemirror.llm.toxicity import score_toxicity

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Flag the 20% holdout split, whose labels must not be trained on. Excludes null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def read_high_quality_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read(spark, data_dir, "labels").filter(F.col("quality") == 1).select("doc_id")
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks of token ids that fit the training context window."""
    return tokenize_into_chunks(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )


def detect_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash known-pattern matches.

    The span of an assignment runs from its name to the end of its value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read(spark, data_dir), ScanOptions(whole_matches=True)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the training split and predict every document's language."""
    docs = read(spark, data_dir)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    )
    language = F.col("language").alias("lang_pred")
    return predictions.select("doc_id", held_out(), language, "score", "rejected")


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics for every document and flag whether it passes the quality rules."""
    metrics = [
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    ]
    short_or_repetitive = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    flag_columns = {
        "base_failed": short_or_repetitive,
        "kept": F.col("rejected_by").isNull(),
    }
    rule_results = apply_rules(read(spark, data_dir), report=metrics)
    return rule_results.withColumns(flag_columns).drop("rejected_by")


RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1),
         range(3) steps(step)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
           AND 5 * len(regexp_extract_all(body, '[A-Z]')) <= 2 * word_chars
           AND 10 * len(regexp_extract_all(body, '[0-9]')) <= 3 * word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN repeats USING (row_no)
"""


def find_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return find_near_duplicates(read(spark, data_dir))


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(member) AS component_id, doc_id = min(member) AS kept
FROM reached GROUP BY doc_id
"""


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the high-quality ones and flag which to keep."""
    return score_quality(read(spark, data_dir), read_high_quality_ids(spark, data_dir))


def build_packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence, with a checksum of its token ids."""
    chunks = build_training_chunks(read(spark, data_dir))
    return pack(
        chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def compute_best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's n-best segmentations and check that each decodes to its text."""
    return encode_n_best(
        read(spark, data_dir), resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the training split's labels and score every document."""
    labels = read(spark, data_dir, "labels").filter(~held_out())
    scores = score_toxicity(read(spark, data_dir), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted, "terms", "evidence")
