"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to".split(),
    "bb": "zé vü gry xo bré dwa fjo chy".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row count hash node kept trusted rank size score toxic sketch spans host template "
    "n_words perplexity component_id fold place has_letter offset sequence_id piece _salt"
).split()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate words of one to three syllables, twelve per line, weighted toward short words."""
    vocab = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in product(SYLLABLES[language], repeat=n)
    ]
    cum_weights = list(accumulate(1 / rank for rank in range(4, len(vocab) + 4)))
    words = random.Random(seed).choices(vocab, cum_weights=cum_weights, k=n_words)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "word"),
    (5, "12 34 !?"),
    (6, "İstanbul ΣΊΣΥΦΟΣ é 😀 no break ▁ 日本語 \x00 end\n\nend\nend"),
    (7, prose(7)),
    (7, prose(7)),
    (8, prose(7)),
    (9, prose(9)),
    (9, prose(10)),
    (None, prose(11)),
    (None, None),
    (-(2**63), prose(12, 60_000)),
    (2**63 - 1, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = [
        (doc_id, text, *(lang or [None]), None, len(text or ""))
        for doc_id, text, *lang in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, *records).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})
