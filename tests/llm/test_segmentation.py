import random
from functools import cache
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor

from tablemirror.llm.lattice import PieceVocabulary
from tablemirror.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    compute_best_segmentations,
    read,
)
from tablemirror.llm.segmentation import decode, encode_n_best
from tablemirror.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


def test_n_best_paths_match_reference_search(spark, model_path):
    vocab = PieceVocabulary(model_path)
    surfaces = vocab.surfaces.to_pylist()
    byte_ids = set(vocab.byte_ids)
    scores = {
        s.decode(): vocab.scores[n] for n, s in enumerate(surfaces) if n not in byte_ids
    }

    @cache
    def compute_best_scores(text):
        if not text:
            return [0.0]
        prefix_scores = {
            text[0]: len(text[0].encode()) * vocab.scores[vocab.byte_ids[0]]
        }
        prefix_scores |= {
            prefix: scores[prefix] for prefix in accumulate(text) if prefix in scores
        }
        suffix_scores = {
            prefix: compute_best_scores(text.removeprefix(prefix))
            for prefix in prefix_scores
        }
        totals = [
            prefix_scores[prefix] + score
            for prefix in prefix_scores
            for score in suffix_scores[prefix]
        ]
        return sorted(totals, reverse=True)[:12]

    rng = random.Random(6)
    fragments = [
        *"the inter national ization é 日本 😀 ▁ aaaa 7 .".split(),
        " ",
        "   ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 14)) for n in range(80)]
    segmentations = sorted(
        encode_n_best(documents(spark, enumerate(texts)), model_path, 12).collect()
    )
    for doc_id, text in enumerate(texts):
        rows = [row for row in segmentations if row.doc_id == doc_id]
        assert [row.score for row in rows] == compute_best_scores(text and " " + text)
        assert len({tuple(row.ids) for row in rows}) == len(rows)
        assert all(
            row.round_trip and vocab.scores[row.ids].sum() == row.score for row in rows
        )


def test_edge_case_rows_round_trip(odd_docs, model_path):
    decoded_df = decode(encode_n_best(odd_docs, model_path, 1), model_path)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_handles_nulls_and_invalid_utf8(spark, model_path):
    lead_byte_id = int(PieceVocabulary(model_path).byte_ids[0xC3])
    rows = [(1, None), (2, [1, None, 2]), (3, [lead_byte_id])]
    encoded_df = make_df(spark, "doc_id long, ids array<int>", *rows)
    assert dict(decode(encoded_df, model_path).collect()) == {1: "", 2: "", 3: "�"}


def test_empty_table(no_docs, model_path):
    assert decode(encode_n_best(no_docs, model_path), model_path).collect() == []


def test_sentencepiece_library_decodes_encoded_corpus(spark, given_export, model_path):
    model = SentencePieceProcessor(model_file=str(model_path))
    texts = dict(read(spark, given_export).select("doc_id", "text").collect())
    segmentations = (
        compute_best_segmentations(spark, given_export).toArrow().to_pydict()
    )
    assert set(segmentations["doc_id"]) == texts.keys() and all(
        segmentations["round_trip"]
    )
    assert model.decode(segmentations["ids"]) == [
        texts[doc_id] for doc_id in segmentations["doc_id"]
    ]
