import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablemirror.errors import ConfigurationError
from tablemirror.llm.packing import (
    assemble_sequences,
    nonnegative_least_squares,
    pack,
    plan_packing,
)
from tablemirror.llm.queries import (
    WORD_TOKENIZER_FILE,
    build_packing_layout,
    read,
    build_training_chunks,
)
from tablemirror.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import to_multiset, make_df


def reference_chunks(rows, tokenizer_file=WORD_TOKENIZER_FILE, window=2048):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, start, len(chunk), chunk.tobytes(), len(ids)


def check_packing_and_get_padding_ratio(packed_rows, window=2048):
    """Assert that sequences have consecutive IDs, no gaps and fit the window; return the padding ratio."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= window and set(lengths) == set(range(len(lengths)))
    return 1 - sum(lengths.values()) / (window * len(lengths))


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(8)
    fragments = [
        *"Word İ ß ǅ Σ é ª 's 'LL . ,) ! 12 😀 <|endoftext|> _".split(),
        *" \n\x1c\x85\xa0",
    ]
    fragments += [" "] * 8 + [chr(code) for code in range(0xB0, 0x250, 7)]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), resolve_tokenizer_path(name), end_id=1, window=64
    )
    assert to_multiset(chunks_df) == to_multiset(
        reference_chunks(rows, name, window=64)
    )


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(3, size=(20, 60)).astype(float)
    target = rng.normal(5, 5, 20)
    solution = nonnegative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and gradient.max() < 1e-6
    assert gradient[solution > 0] == pytest.approx(0, abs=1e-6)


def test_plan_is_optimal_where_greedy_packing_is_not():
    histogram = Counter({44: 10**12, 32: 2 * 10**12, 28: 2 * 10**12, 36: 10**12})
    assert (
        sum(pattern.repeats for pattern in plan_packing(histogram, 100)) == 2 * 10**12
    )


@pytest.mark.parametrize("seed", range(20))
def test_plan_assigns_every_chunk(seed):
    rng = random.Random(seed)
    sizes = rng.sample(range(1, 65), rng.randrange(1, 65))
    histogram = Counter(
        {size: rng.randrange(1, 10 ** rng.randrange(1, 12)) for size in sizes}
    )
    assigned_counts = Counter()
    for sizes, repeats in plan_packing(histogram, 64):
        assert sum(sizes.elements()) <= 64
        assigned_counts.update({size: count * repeats for size, count in sizes.items()})
    assert assigned_counts == histogram


def test_packs_corpus_with_low_padding(spark, given_export):
    packed_rows = build_packing_layout(spark, given_export).collect()
    expected = reference_chunks(
        read(spark, given_export).select("doc_id", "text").collect()
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*c[:3], zlib.crc32(c[3]), c[4]) for c in expected
    )
    assert check_packing_and_get_padding_ratio(packed_rows) < 0.01


def test_packs_edge_case_rows_into_assigned_sequences(odd_docs):
    packed_df = pack(with_clashing_columns(build_training_chunks(odd_docs)))
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        reference_chunks(EDGE_CASE_ROWS)
    )
    assert check_packing_and_get_padding_ratio(packed_rows) < 0.05 and {
        row.piece for row in packed_rows
    } == {"piece"}
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=0).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert len(sequence.ids) == 4 * 2048 and row.offset in sequence.offsets
        assert sequence.ids[4 * row.offset :].startswith(row.ids)


def test_empty_table(no_docs):
    assert pack(build_training_chunks(no_docs)).collect() == []


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ConfigurationError):
        pack(make_df(spark, "length long", (length,)))
