import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemirror.llm.block_max import BlockMaxIndex, TermVector
from tablemirror.llm.queries import read, compute_toxicity_scores
from tablemirror.llm.toxicity import score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import data_dir, make_df

# Synthetic placeholders for insults.
INSULTS = ["blorg", "snarf", "grüx", "wibbet", "zonk"]
LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_vector(row):
    return TermVector(np.flatnonzero(row), row[row > 0])


@pytest.mark.parametrize("k", [1, 7, 1_000])
def test_index_matches_brute_force_search(k):
    rng = np.random.default_rng(9)
    counts = rng.integers(1, 3, (600, 30)) * (rng.random((600, 30)) < 0.08)
    rows = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    index = BlockMaxIndex([to_sparse_vector(row) for row in rows[:500]], block_rows=8)
    for query in rows[450:]:
        cosines = (rows[:500] @ query).round(9)
        expected = np.argsort(-cosines, kind="stable")[
            : min(k, np.count_nonzero(cosines))
        ]
        neighbors, similarities = index.nearest(to_sparse_vector(query), k)
        assert neighbors.tolist() == expected.tolist()
        assert similarities == pytest.approx(cosines[expected])


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    rows = [
        np.array([math.cos(angle), math.sin(angle)])
        for angle in np.linspace(0.1, 1.5, 800)
    ]
    index = BlockMaxIndex([to_sparse_vector(row) for row in rows], block_rows=8)
    scanned_posting_lists = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda a, b: scanned_posting_lists.extend(a) or original_score(a, b),
    )
    assert index.nearest(to_sparse_vector(np.array([1.0, 0.0])), 3)[0].tolist() == [
        0,
        1,
        2,
    ]
    assert len(scanned_posting_lists) == 2


def test_returns_scores_with_supporting_evidence(spark, no_broadcasts):
    rng = random.Random(10)
    insults = {n: rng.choices(INSULTS, k=3) if n % 6 == 0 else [] for n in range(420)}
    texts = {
        n: prose(n, 60) + " " + "!".join(words).upper() for n, words in insults.items()
    }
    texts[414] = prose(414, 5_000) + " " + texts[414]
    labels = make_df(spark, LABEL_SCHEMA, *[(n, int(n % 6 == 0)) for n in range(300)])
    rows = score_toxicity(documents(spark, texts.items()), labels).collect()

    doc_frequency = Counter(word for words in insults.values() for word in set(words))

    def compute_tfidf(doc_id):
        weights = {
            word: (1 + math.log(count))
            * (1 + math.log(421 / (1 + doc_frequency[word])))
            for word, count in Counter(insults[doc_id]).items()
        }
        return np.array([weights.get(word, 0) for word in INSULTS]) / math.hypot(
            *weights.values()
        )

    assert len(rows) == len(texts)
    for row in rows:
        assert set(row.terms.split()) == set(insults[row.doc_id])
        assert (
            row.score > 0.9 and row.evidence
            if insults[row.doc_id]
            else row.score < 0.05
        )
        for example in row.evidence:
            assert example.doc_id < 300 and example.toxic_share == 1
            assert example.similarity == pytest.approx(
                compute_tfidf(row.doc_id) @ compute_tfidf(example.doc_id)
            )


def test_detects_weaker_terms_but_ignores_incidental_terms_in_near_duplicates(spark):
    # In the labelled data, the third insult always co-occurs with two stronger ones.
    insults = ["blorg snarf zonk"] * 15 + ["blorg snarf"] * 15 + [""] * 270
    texts = [f"{prose(n, 60)} {words}" for n, words in enumerate(insults)]
    texts += [f"{prose(500, 60)} blorg snarf teapot {n}" for n in range(20)]
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        *[(n, int("blorg" in text)) for n, text in enumerate(texts)],
    )
    docs = documents(
        spark, [*enumerate(texts), (-2, prose(600, 60) + " zonk" * 3), (-1, "teapot")]
    )
    weak_term_doc, incidental_term_doc = sorted(
        score_toxicity(docs, labels).filter("doc_id < 0").collect()
    )
    assert (
        weak_term_doc.terms == "zonk"
        and weak_term_doc.evidence
        and weak_term_doc.score > 0.5
    )
    assert incidental_term_doc.terms == "" and incidental_term_doc.score < 0.05


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scored_df = compute_toxicity_scores(spark, folder).join(
        read(spark, folder, "labels"), "doc_id"
    )
    rows = (
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert dict(rows)[1] > 0.88 and dict(rows)[0] < 0.005


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        (1, 0),
        (4, None),
        (None, 1),
        (7, 0),
        (7, 1),
        (9, 0),
        (99, 1),
    )
    rows = score_toxicity(odd_docs, labels).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 < row.score < 0.5 for row in rows)


def test_no_labels_and_no_documents(spark, odd_docs, no_docs):
    labels = make_df(spark, LABEL_SCHEMA)
    assert {row.score for row in score_toxicity(odd_docs, labels).collect()} == {0}
    assert score_toxicity(no_docs, labels).collect() == []
