import pytest

from tablemirror.llm.frames import Lookup
from tablemirror.operators.bloom import BloomFilter
from tests.support import to_multiset, make_df


@pytest.mark.parametrize(("ids_per_word", "most_passing"), [(4, 0.02), (32, 0.55)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, scratch, ids_per_word, most_passing
):
    n_words, n_absent_ids = 512, 50_000
    lookup_df = spark.range(ids_per_word * n_words).selectExpr("int(id) AS id")
    bloom = BloomFilter(scratch, lookup_df, "id", n_words)
    probe_df = spark.range(-n_absent_ids, ids_per_word * n_words)
    candidates_df = bloom.passing(probe_df)
    rejected_df = bloom.failing(probe_df)
    assert bloom.table.count() <= n_words
    assert to_multiset(candidates_df) + to_multiset(rejected_df) == to_multiset(
        probe_df
    )
    assert rejected_df.filter("id >= 0").isEmpty()
    assert 0 < candidates_df.filter("id < 0").count() < most_passing * n_absent_ids


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
@pytest.mark.parametrize("ids", [[], [None, 1, 7, 9, -(2**63), *range(1000, 1500)]])
@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_filtered_join_matches_regular_join(
    spark, scratch, odd_docs, no_broadcasts, monkeypatch, how, ids, words
):
    # A one-word Bloom filter saturates, so every row passes and only the exact join filters rows.
    monkeypatch.setattr(
        "tablemirror.llm.frames.BloomFilter", lambda *args: BloomFilter(*args, words)
    )
    docs_df = odd_docs.selectExpr("*", "0 AS word", "0 AS bits", "0 AS `a.b`")
    lookup_df = make_df(spark, "doc_id long", *[(doc_id,) for doc_id in ids])
    result_df = Lookup(scratch, lookup_df).sift(docs_df, "doc_id", how)
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df) == to_multiset(docs_df.join(lookup_df, "doc_id", how))
