import pytest
from pyspark.sql import functions as F

from tablemirror.llm import fingerprints as sketches
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, tokenize_words
from tests.support import get_executed_plan, make_df


def shingles(text):
    words = tokenize_words(text)
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def compare_fingerprints(spark, left, right, scale):
    pair_df = make_df(spark, "one string, other string", (left, right))
    left, right = (sketches.sketch(F.col(name), scale) for name in pair_df.columns)
    hashes = (sketches.text_hash(F.col(name)) for name in pair_df.columns)
    jaccard = sketches.estimate_jaccard(left, right, *hashes)
    return pair_df.select(sketches.containment(left, right), jaccard).first()


def test_scale_one_is_exact(spark):
    left = prose(1, 300) + " " + prose(2, 100)
    right = prose(1, 300) + " " + prose(3, 500)
    intersection = shingles(left) & shingles(right)
    union = shingles(left) | shingles(right)
    expected = (len(intersection) / len(shingles(left)), len(intersection) / len(union))
    assert compare_fingerprints(spark, left.upper(), right, 1) == pytest.approx(
        expected
    )


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = prose(1, 1_000) + " " + prose(2, 1_000)
    long_text = prose(3, 50_000) + " " + prose(1, 1_000)
    containment, jaccard = compare_fingerprints(spark, passage, long_text, 8)
    assert containment == pytest.approx(0.5, abs=0.1)
    assert jaccard < 0.03


def test_empty_sketches_fall_back_to_text_hash(spark):
    scale = 2**62
    assert tuple(compare_fingerprints(spark, "ka lo mi", "nu pe ra", scale)) == (
        None,
        0.0,
    )
    assert tuple(compare_fingerprints(spark, "ka lo mi", None, scale)) == (None, 0.0)
    assert tuple(compare_fingerprints(spark, "ka lo mi", "Ka  lo\nmi", scale)) == (
        None,
        1.0,
    )


def test_sketches_merge_and_downsample(spark):
    texts_df = make_df(
        spark, "one string, other string", (prose(1, 500), prose(2, 500))
    )
    left, right = (
        sketches.sketch(F.col(name), 4, width=1) for name in texts_df.columns
    )
    merged_sketch = sketches.downsample_sketch(sketches.merge(left, right), 16)
    full_text_sketch = sketches.sketch(F.concat_ws(" ", "one", "other"), 16, width=1)
    actual, expected = texts_df.select(merged_sketch, full_text_sketch).first()
    assert actual == expected and actual


def test_estimates_containment_in_collection(spark):
    collection_df = sketches.compute_fingerprints(
        documents(spark, [(n, prose(n)) for n in range(5)]), 1
    )
    rows = [(1, prose(1)), (2, prose(2) + " " + prose(50)), (3, prose(51)), (4, None)]
    queries_df = sketches.compute_fingerprints(documents(spark, rows), 1)
    actual = dict(sketches.estimate_containment(queries_df, collection_df).collect())
    assert actual == {1: 1.0, 2: pytest.approx(116 / 236), 3: 0.0, 4: None}


def test_handles_edge_case_rows(odd_docs):
    result_df = sketches.compute_fingerprints(odd_docs, 1)
    assert "Python" not in get_executed_plan(result_df)
    rows = result_df.collect()
    actual = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert actual[1] == actual[2] == actual[3] == [] and len(actual[4]) == 1
    assert actual[7] == actual[8]
    assert len(actual[-(2**63)]) == len(shingles(prose(12, 60_000)))


def test_handles_empty_input(spark, no_docs):
    assert sketches.compute_fingerprints(no_docs).collect() == []
    assert tuple(compare_fingerprints(spark, None, "", 8)) == (None, 1.0)
