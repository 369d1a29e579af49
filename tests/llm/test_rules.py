import time

import numpy as np
import pyarrow as pa

from tablemirror.llm.measures import Measured, n_words
from tablemirror.llm.queries import RULE_VERDICTS_SQL, evaluate_quality_rules
from tablemirror.llm.rules import (
    RULES,
    Rule,
    apply_rules,
    find_first_failed_rule,
    keep_passing,
    plan_cascade,
)
from tests.llm.corpus import documents, prose
from tests.support import assert_matches_sql, to_multiset

# Each text is deliberately constructed to fail one specific rule.
FAILING_TEXT_BY_RULE = {
    "too_short": prose(1, 49),
    "repeated_words": prose(2, 40) + " " + prose(2, 40).replace("\n", " "),
    "repeated_lines": prose(3) + "\nread on" * 15,
    "symbols": prose(4).replace("a ", "a# "),
    "capitals": prose(5).upper(),
    "digits": " ".join(map(str, range(100, 200))),
    "short_words": " ".join(map(chr, range(0x4E00, 0x4E60))),
    "long_words": prose(6).replace(" ", "x" * 20 + " "),
}


def test_each_rule_rejects_only_its_target_text():
    metrics = Measured(pa.array([*FAILING_TEXT_BY_RULE.values(), prose(7, 50)]))
    for cascade in (RULES, RULES[::-1]):
        assert find_first_failed_rule(metrics, cascade).to_pylist() == [
            *FAILING_TEXT_BY_RULE,
            None,
        ]


def test_later_rules_skip_rejected_texts():
    calls = []

    def spy_predicate(metrics):
        calls.append(metrics[n_words].tolist())
        return metrics[n_words] == len(calls)

    find_first_failed_rule(
        Measured(pa.array(["a b", "a", "a b c"])), [Rule("watch", spy_predicate)] * 5
    )
    assert calls == [[2, 1, 3], [2, 3], [3]]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(name, cpu_seconds, rejected_word_counts):
        def rejects(metrics):
            deadline = time.thread_time() + cpu_seconds
            while time.thread_time() < deadline:
                pass
            return np.isin(metrics[n_words], rejected_word_counts)

        return Rule(name, rejects)

    rules = [
        make_rule("implied by cheap", 0.02, [1, 2]),
        make_rule("dear", 0.3, [5, 6, 7, 8, 9]),
        make_rule("narrow", 0.02, [10]),
        make_rule("cheap", 0.01, [1, 2, 3]),
    ]
    plan = plan_cascade(documents(spark, [(n, "a " * n) for n in range(1, 11)]), rules)
    assert [step.rule.name for step in plan] == [
        "cheap",
        "narrow",
        "dear",
        "implied by cheap",
    ]
    assert [step.rejected_share for step in plan] == [0.3, 0.1, 0.5, 0.2]


def test_rule_results_match_sql_on_corpus(spark, given_export):
    assert_matches_sql(
        evaluate_quality_rules(spark, given_export), given_export, RULE_VERDICTS_SQL
    )


def test_rule_results_match_sql_on_edge_case_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        evaluate_quality_rules(spark, str(tmp_path)), str(tmp_path), RULE_VERDICTS_SQL
    )


def test_filtering_preserves_schema_and_duplicates(odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("source", "source.name")
    filtered_df = keep_passing(docs)
    assert (filtered_df.dtypes, to_multiset(filtered_df)) == (
        docs.dtypes,
        to_multiset(docs.filter("text LIKE '% ka %'")),
    )
    assert keep_passing(no_docs).collect() == apply_rules(no_docs).collect() == []
