"""Quality rules, applied as a short-circuit cascade.

A document goes at the first rule that rejects it, and later rules never measure it. The order is
planned on a sample, so that the rules that reject the most per second come first. It changes the
cost and which rule is named, never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.arrays import iter_chunks
from tablemirror.llm.frames import (
    CHUNK_BYTES,
    Batches,
    Columns,
    id_and_text,
    map_chunks,
)
from tablemirror.llm.measures import (
    TextMetric,
    Measured,
    n_capitals,
    n_digits,
    n_dup_lines,
    n_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A test that marks the texts of a batch that are to go."""

    name: str
    rejects: Callable[[Measured], np.ndarray]


@dataclass(frozen=True)
class Estimate:
    """What a rule did on the sample: the share it rejected, and its seconds per document."""

    rule: Rule
    rejected_share: float
    seconds: float


RULES = (
    Rule("too_short", lambda text: text[n_words] < 50),
    Rule("repeated_words", lambda text: 2 * text[n_repeat_words] > text[n_words]),
    Rule("repeated_lines", lambda text: 2 * text[n_dup_lines] > text[n_lines]),
    Rule("symbols", lambda text: 10 * text[n_symbols] > text[n_words]),
    Rule("capitals", lambda text: 5 * text[n_capitals] > 2 * text[word_chars]),
    Rule("digits", lambda text: 10 * text[n_digits] > 3 * text[word_chars]),
    Rule("short_words", lambda text: text[word_chars] < 2 * text[n_words]),
    Rule("long_words", lambda text: text[word_chars] > 15 * text[n_words]),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Estimate]:
    """Time every rule on about ``sample_rows`` documents, and order the rules.

    Each place goes to the rule that rejects the most per second among the documents that the
    rules before it let through. Ties go to the cheaper rule, then to the one listed first.
    """

    def try_rules(chunk: pa.RecordBatch) -> Columns:
        rejected = np.zeros((len(chunk), len(rules)), bool)
        seconds = []
        for number, rule in enumerate(rules):
            texts = Measured(chunk["text"])
            began = time.thread_time()
            rejected[:, number] = rule.rejects(texts)
            seconds.append((time.thread_time() - began) / len(chunk))
        return [rejected.tolist(), [seconds] * len(chunk)]

    numbers = list(range(len(rules)))
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = map_chunks(
        sample, try_rules, "rejected array<boolean>, seconds array<double>"
    )
    spent = F.array(*[F.sum(F.col("seconds")[number]) for number in numbers])
    outcomes = trials.groupBy("rejected").agg(F.count("*"), spent).collect()
    if not outcomes:
        return [Estimate(rule, 0.0, 0.0) for rule in rules]

    rejected, passing, seconds = map(np.array, zip(*outcomes, strict=True))
    shares = passing @ rejected / passing.sum()
    costs = np.maximum(seconds.sum(axis=0) / passing.sum(), 1e-12)
    plan = []
    while numbers:
        gains = passing @ rejected / costs
        _, _, best = min((-gains[number], costs[number], number) for number in numbers)
        numbers.remove(best)
        plan.append(Estimate(rules[best], float(shares[best]), float(costs[best])))
        passing = passing * ~rejected[:, best]
    return plan


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[TextMetric] = ()
) -> DataFrame:
    """``doc_id``, ``rejected_by`` and the ``report`` measures of each row, over its whole text.

    ``rejected_by`` is null if no rule rejects the text. A null text counts as empty, which the
    default rules reject as too short. Repeated rows and null ids give rows like any other.
    """
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules)]

    def judge(chunk: pa.RecordBatch) -> Columns:
        texts = Measured(chunk["text"])
        reported = [texts[measure] for measure in report]
        return [chunk["doc_id"], find_first_failed_rule(texts, cascade), *reported]

    fields = [
        "doc_id long",
        "rejected_by string",
        *[f"{each.__name__} long" for each in report],
    ]
    return map_chunks(id_and_text(docs), judge, ", ".join(fields))


def keep_passing(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that :func:`apply_rules` does not reject. Nothing is shuffled."""
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules)]

    def passing(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            yield chunk.filter(
                find_first_failed_rule(Measured(chunk["text"]), cascade).is_null()
            )

    # On the way to Python, Spark would read a dot in a column's name as a path.
    plain = docs.toDF(
        *[name if name == "text" else f"c{n}" for n, name in enumerate(docs.columns)]
    )
    return plain.mapInArrow(passing, plain.schema).toDF(*docs.columns)


def find_first_failed_rule(texts: Measured, cascade: Sequence[Rule]) -> pa.Array:
    """The name of the first rule that rejects each text. A rule sees only the texts still left."""
    names = np.full(len(texts), None)
    left = np.arange(len(texts))
    for rule in cascade:
        rejected = rule.rejects(texts)
        names[left[rejected]] = rule.name
        if rejected.all():
            break
        if rejected.any():
            left = left[~rejected]
            texts = texts.only(~rejected)
    return pa.array(names, pa.string())
