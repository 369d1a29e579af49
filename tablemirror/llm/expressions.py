"""Helpers for operators implemented entirely as native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sum(values: Column) -> Column:
    """Return the cumulative sum of an integer array.

    Each append copies the array, so sums are computed in small blocks to limit copying.
    """
    zero = F.lit(0).cast("long")

    def prefix_sums(initial: Column, items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items), F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start + 1, _BLOCK_SIZE))

    def accumulate_blocks(blocks: Column) -> Column:
        sums = F.transform(
            blocks, lambda block: F.aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(zero, sums), 1, F.size(blocks))
        totals = F.zip_with(
            offsets, blocks, lambda offset, block: prefix_sums(offset, block)
        )
        return F.flatten(
            F.transform(totals, lambda block: F.slice(block, 2, _BLOCK_SIZE))
        )

    return let(let(values, split_into_blocks), accumulate_blocks)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring of ``text`` for each ``(start, end)`` in ``spans``.

    Offsets are zero-based code points. Spark locates a code point by scanning from the start of
    the string, so the text is split into small blocks once and each substring is read from the
    blocks it overlaps.
    """

    def extract_from_blocks(blocks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first, last = (
                F.floor(offset / _BLOCK_SIZE) for offset in (span.start, span.end)
            )
            segment = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.substring(
                segment, span.start % _BLOCK_SIZE + 1, span.end - span.start
            )

        return F.transform(spans, extract_span)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0),
        extract_from_blocks,
    )


def find_match_spans(
    text: Column, pattern: str, group: int = 0, full_span: bool = False
) -> Column:
    """Return ``(start, end, value)`` of ``group`` for each leftmost regex match.

    Offsets are zero-based code points. The group must end where the match ends, and matches must
    be non-empty.

    :param full_span: use the start of the full match as ``start``. ``value`` is still the text
        captured by the group.
    """

    def compute_spans(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else values
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(values) > 0, cumulative_sum(strides)).otherwise(F.array())
        texts = F.arrays_zip(
            (matches if full_span else values).alias("span"), values.alias("value")
        )
        return F.zip_with(
            ends,
            texts,
            lambda end, match: F.struct(
                (end - F.length(match.span)).alias("start"),
                end.alias("end"),
                match.value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), group), compute_spans)
