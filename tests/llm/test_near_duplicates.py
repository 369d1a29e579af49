import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tablemirror.llm.components import ConnectedComponents
from tablemirror.llm.minhash import (
    LshBanding,
    symmetric_difference_lower_bound,
    parity_bitmap,
)
from tablemirror.llm.near_duplicates import (
    DedupOptions,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablemirror.llm.queries import DUPLICATE_GROUPS_SQL, find_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, tokenize_words
from tests.support import assert_matches_sql, to_multiset, make_df


def brute_force_duplicate_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text.encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [(n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in texts]


def make_near_duplicate_texts():
    """Generate a large near-threshold cluster, an edit chain, a shared passage and short texts."""
    rng = random.Random(3)

    def mutate(text, n_edits):
        words = tokenize_words(text)
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"new{rng.randrange(10**9)}"
        return " ".join(words)

    texts = [prose(1, 200)] + [
        mutate(prose(1, 200), rng.randrange(9)) for _ in range(90)
    ]
    texts += [mutate(text, 1) for text in texts[:40]]
    texts.append(prose(2, 200))
    for _ in range(25):
        texts.append(mutate(texts[-1], 5))
    texts += [prose(3, 80) + " " + prose(100 + n, 4 * n) for n in range(30)]
    texts += ["One two", "ONE\ttwo", "one two three", "É a", "é a"]
    texts += ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_duplicate_groups_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert to_multiset(
        find_near_duplicates(documents(spark, texts.items()))
    ) == to_multiset(brute_force_duplicate_groups(texts))


def test_small_tiles_and_shuffle_joins_match_brute_force(spark, no_broadcasts):
    texts = make_near_duplicate_texts()
    result_df = find_near_duplicates(
        documents(spark, texts.items()), DedupOptions(tile_rows=2)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_duplicate_groups(texts))


def test_corpus_duplicate_groups_match_reference_sql(spark, given_export):
    assert_matches_sql(
        find_duplicate_groups(spark, given_export), given_export, DUPLICATE_GROUPS_SQL
    )


def test_lsh_banding_achieves_expected_recall():
    rng = np.random.default_rng(4)
    banding = LshBanding(half_keys=4)
    n_matches = 0
    for _ in range(2_000):
        values = rng.integers(2**64, size=40, dtype=np.uint64)
        left, right = (
            np.frombuffer(banding.signature(v), "<u2")
            for v in (values[:35], values[5:])
        )
        n_matches += sum(
            banding.meet_first_in(band, left, right[None])[0] for band in range(4)
        )
    assert n_matches / 2_000 == pytest.approx(banding.recall(0.75), abs=0.04)
    assert LshBanding().recall(0.75) > 0.99998


def test_parity_bitmaps_never_overestimate_symmetric_difference():
    rng, ratios = np.random.default_rng(5), []
    for size in range(8, 600):
        values = rng.integers(2**64, size=size, dtype=np.uint64)
        left = values[: -size // 8]
        right = values[size // 5 :]
        lower_bound = symmetric_difference_lower_bound(
            parity_bitmap(left), parity_bitmap(right)
        )
        ratios.append(lower_bound / len(np.setxor1d(left, right)))
    assert max(ratios) == 1 and np.mean(ratios) > 0.95


def test_labels_connected_components_of_long_chain(spark, scratch):
    chain = random.Random(5).sample(range(100), 60)
    components = ConnectedComponents(scratch)
    components.link(
        make_df(spark, "one long, other long", *pairwise(chain), (200, 201))
    )
    ids_df = make_df(spark, "doc_id long", *[(n,) for n in (*chain, 201, 300)])
    expected = dict.fromkeys(chain, min(chain)) | {201: 200, 300: 300}
    assert dict(components.label(ids_df, "doc_id", "component").collect()) == expected


def test_handles_edge_case_rows(odd_docs):
    rows = find_near_duplicates(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [(row.doc_id, row.component_id) for row in rows if not row.kept] == [(8, 7)]
    assert {row.doc_id for row in rows if row.n_shingles == 0} == {1, 2, 3, None}


def test_deduplicates_and_preserves_all_columns(odd_docs):
    expected_df = odd_docs.filter("doc_id IS DISTINCT FROM 8").distinct()
    assert to_multiset(drop_near_duplicates(odd_docs)) == to_multiset(expected_df)


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
