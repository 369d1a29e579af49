"""Tokenize documents and split the token ids into chunks that fit a model's context window."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablemirror.errors import ConfigurationError
from tablemirror.llm.arrays import iter_chunks
from tablemirror.llm.frames import (
    CHUNK_BYTES,
    Batches,
    Columns,
    id_and_text,
    map_batches,
)

ID_BYTES = 4
WINDOW = 2048

_MAX_CACHED_WORDS = 700_000
_MAX_CACHED_WORD_BYTES = 64
_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_PROBE_TEXT = "Word, don't\tÉté!!  x9 (a_b) camelCase.\n\nstraße: end"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder of the tokenizer files"
        )
    return Path(directory, filename)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into chunks of up to ``window`` ids.

    Each row has ``doc_id``, the chunk's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, and its ``ids`` as little-endian unsigned 32-bit integers. Null or empty
    text yields only ``end_id``. Duplicate rows and null document ids are kept. The tokenizer file
    is read on the driver, so executors do not need it.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Batches) -> Iterable[Columns]:
        encode, end_bytes = None, _ids_to_bytes([end_id])
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            encode = encode or _build_encoder(Tokenizer.from_str(tokenizer_json))
            texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            rows = []
            for doc_id, text in zip(chunk["doc_id"].to_pylist(), texts, strict=True):
                ids = encode(text) + end_bytes
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, window):
                    window_ids = ids[start * ID_BYTES : (start + window) * ID_BYTES]
                    rows.append(
                        (
                            doc_id,
                            start,
                            len(window_ids) // ID_BYTES,
                            window_ids,
                            n_tokens,
                        )
                    )
            yield list(zip(*rows, strict=True))

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_batches(id_and_text(docs), tokenize_batches, schema)


def _build_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a cached per-word encoder if the tokenizer drops whitespace, else a full-text one."""

    def encode_text(text: bytes) -> bytes:
        return _ids_to_bytes(
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def encode_by_word(text: bytes) -> bytes:
        return b"".join(map(word_cache.__getitem__, text.split()))

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_text
    word_cache = _WordCache(tokenizer, encode_text)
    return (
        encode_by_word
        if encode_by_word(_PROBE_TEXT.encode()) == encode_text(_PROBE_TEXT.encode())
        else encode_text
    )


class _WordCache(dict):
    """Cache of token ids by word. Most words in a corpus repeat, so the hit rate is high.

    Normalization and pre-tokenization cost more than the tokenizer model itself. On a cache miss,
    Latin-script words go directly to the model, using a character map derived from the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[bytes], bytes]) -> None:
        self._encode = encode
        self._tokenize = tokenizer.model.tokenize
        self._stems: dict[str, bytes] = {}
        self._spelling = {}
        for letter in _LATIN_LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            if len(normalized) == 1:
                self._spelling[ord(letter)] = tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )[0][0]
        letters = "".join(map(chr, self._spelling))
        self._split = re.compile(f'([{letters}]+)([!"#$%&)*,.:;?]*)').fullmatch

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > _MAX_CACHED_WORD_BYTES:
            return self._encode(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
            self._stems.clear()
        match = self._split(word.decode())
        if match is None:
            ids = self._encode(word)
        else:
            stem = match[1].translate(self._spelling)
            ids = self._stems.get(stem)
            if ids is None:
                ids = self._stems[stem] = _ids_to_bytes(
                    [token.id for token in self._tokenize(stem)]
                )
            if match[2]:
                ids += self[match[2].encode()]
        self[word] = ids
        return ids


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
