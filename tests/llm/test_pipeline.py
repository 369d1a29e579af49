import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import to_multiset, make_df


@pytest.fixture
def folder(spark, tmp_path):
    trusted_rows = [(n, 1) for n in range(100, 160)]
    labels = make_df(spark, "doc_id long, quality int", *trusted_rows, (None, None))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_applies_expected_changes(spark, scratch, folder):
    clean_rows = [(n, prose(n)) for n in range(100, 200)]
    # Synthetic low-quality text and a fake credential.
    dirty_rows = [
        (201, prose(201).replace(" ", "!! ")),
        (202, prose(202, 40)),
        (203, prose(199) + " lo"),
        (204, prose(204, 400) + " password=hunter2hunter2"),
    ]
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS + clean_rows + dirty_rows)
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(scratch.save(stage(spark, outputs[-1], folder)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    ids = [to_multiset(output.select("doc_id")) for output in outputs[:-1]]
    dropped_ids = [
        {doc_id for (doc_id,) in before - after} for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids == [
        {None, 1, 2, 3, 6, 201},
        {4, 5, 2**63 - 1, 202},
        {7, 8, 203},
        set(),
    ]
    [redacted] = outputs[4].exceptAll(outputs[3]).collect()
    assert redacted.text.endswith(" password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert to_multiset(outputs[5].filter("start = 0").select("doc_id")) == ids[-1]


def test_empty_corpus(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
