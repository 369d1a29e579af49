"""Detect and redact secrets using regexes for known formats and sliding-window entropy for others.

All detection is done with row-level Spark expressions, so a scan requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.errors import ConfigurationError
from tablemirror.llm.expressions import let, find_match_spans, extract_substrings
from tablemirror.llm.frames import id_and_text


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Capture ``group`` must match at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits, at which a window is considered random."""

    alphabet: str
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# About 95% of random 20-character strings meet the entropy threshold of their class.
CLASSES = (
    CharacterClass(hexdigits, 3.0),
    CharacterClass(ascii_uppercase + digits, 3.5),
    CharacterClass(ascii_letters + digits + "+/_-", 3.7),
)

# High-entropy false positives: words, names and paths, numbers, UUIDs, sequential characters,
# and placeholders.
ALLOW_LIST = (
    "[a-z/_-]+|[A-Z/_-]+",
    "(?!.*[A-Z].?[A-Z])[A-Za-z/_-]+",
    "(?!.*(?:[a-z][0-9]|[0-9][a-z]))[a-z0-9+/_-]+",
    "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "(?i).*(?:abcdefgh|01234567).*",
    "(?i).*(?:example|placeholder|changeme).*",
)

ENTROPY_KIND = "entropy"
MASK = "[REDACTED]"


@dataclass(frozen=True)
class ScanOptions:
    """Secret detection settings.

    :param window: entropy window size in characters, which is also the minimum candidate length.
    :param allow_list: regexes for strings to ignore. Each must fully match a candidate or a run of
        one character class within it. They never suppress a match of a known secret pattern.
    :param whole_matches: report the span of the full pattern match, such as ``token=...``
        including the name, instead of only the capture group containing the secret.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    window: int = 20
    whole_matches: bool = False


def scan_secrets(docs: DataFrame, options: ScanOptions = ScanOptions()) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` from :func:`find_secret_spans`.

    The full text is scanned. Null or empty text has no spans. Duplicate rows and null ids are kept.
    """
    return id_and_text(docs).select(
        "doc_id", find_secret_spans(F.col("text"), options).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, options: ScanOptions = ScanOptions(), mask: str = MASK
) -> DataFrame:
    """Replace each secret span in the ``text`` column with ``mask``, preserving nulls.

    Overlapping spans share one mask, while adjacent spans are masked separately. Runtime is
    linear in the text length, regardless of the number of secrets.
    """
    text = F.col("text")

    def apply_mask(spans: Column) -> Column:
        unmasked_parts = extract_substrings(text, _find_gaps(spans, F.length(text)))
        return F.when(F.size(spans) > 0, F.array_join(unmasked_parts, mask)).otherwise(
            text
        )

    return docs.withColumn(
        "text", let(find_secret_spans(F.coalesce(text, F.lit("")), options), apply_mask)
    )


def find_secret_spans(text: Column, options: ScanOptions = ScanOptions()) -> Column:
    """Return ``(start, end, kind)`` per secret, as zero-based, end-exclusive code point offsets.

    Spans of different kinds may overlap. They are sorted by start, then by pattern order in
    ``options.shapes``, with ``entropy`` matches last.
    """
    matches_by_kind = [
        (pattern.kind, _find_pattern_matches(text, pattern, options))
        for pattern in options.shapes
    ]
    matches_by_kind.append((ENTROPY_KIND, _find_high_entropy_matches(text, options)))
    spans = [
        _label_matches(matches, order, kind)
        for order, (kind, matches) in enumerate(matches_by_kind)
    ]
    return F.transform(
        F.sort_array(F.concat(*spans)), lambda span: span.dropFields("order")
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, of any ``window`` consecutive characters.

    Entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of ``c * log2(c)`` over
    the symbol counts ``c``. Each step updates two counts and adjusts ``mass`` from a lookup table.
    Counts are stored as the characters of a string, which ``overlay`` can update cheaply.
    The window is initialized with padding and is only measured once all padding has slid out.
    """
    if not 1 < window < 128:
        raise ConfigurationError("the entropy window must have 2 to 127 characters")
    masses = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    mass_lookup = F.lit(masses)
    pad_symbol = len(alphabet) + 1

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def get_count(state: Column, symbol: Column | int) -> Column:
        return F.ascii(F.substring(state.counts, symbol, 1))

    def adjust_count(state: Column, symbol: Column, delta: int) -> Column:
        def update(count: Column) -> Column:
            counts = F.overlay(state.counts, F.char(count + delta), symbol)
            return build_state(
                counts,
                state.mass + mass_lookup[count + delta] - mass_lookup[count],
                state.least,
            )

        return let(get_count(state, symbol), update)

    def update_min_mass(state: Column) -> Column:
        full_window_mass = F.when(get_count(state, pad_symbol) == 0, state.mass)
        return build_state(
            state.counts, state.mass, F.least(state.least, full_window_mass)
        )

    def slide_window(state: Column, step: Column) -> Column:
        next_state = let(
            adjust_count(state, step[0], -1), lambda acc: adjust_count(acc, step[1], 1)
        )
        return let(next_state, update_min_mass)

    def build_steps(incoming: Column) -> Column:
        padded = F.concat(F.array_repeat(F.lit(pad_symbol), window), incoming)
        outgoing = F.slice(padded, 1, F.size(incoming))
        return F.zip_with(outgoing, incoming, lambda old, new: F.array(old, new))

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char)
    )
    initial_state = build_state(
        F.lit("\0" * len(alphabet) + chr(window)), F.lit(masses[-1]), F.lit(masses[-1])
    )
    return (
        math.log2(window)
        - F.aggregate(let(symbols, build_steps), initial_state, slide_window).least
        / window
    )


def _find_gaps(spans: Column, text_length: Column) -> Column:
    """Return the ``(start, end)`` ranges before, between and after the sorted ``spans``.

    A gap occurs exactly where n spans have ended by the time span n + 1 starts.
    """
    starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    ends = F.array_append(spans["start"], text_length.cast("long"))
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap.start <= gap.end)


def _find_pattern_matches(
    text: Column, secret_pattern: SecretPattern, options: ScanOptions
) -> Column:
    matches = find_match_spans(
        text, secret_pattern.pattern, secret_pattern.group, options.whole_matches
    )
    return F.filter(
        matches, lambda match: F.length(match.value) >= secret_pattern.min_length
    )


def _find_high_entropy_matches(text: Column, options: ScanOptions) -> Column:
    """Find candidates containing a run of one character class that meets its entropy threshold."""
    allow_regex = "|".join(f"(?:{pattern})" for pattern in options.allow_list)

    def apply_allow_list(value: Column, condition: Column) -> Column:
        return F.when(value.rlike(f"^(?:{allow_regex})$"), False).otherwise(condition)

    def build_run_regex(alphabet: str) -> str:
        return f"(?<!{_build_char_class_regex(alphabet)}){_build_char_class_regex(alphabet)}{{{options.window},}}"

    def has_high_entropy_run(candidate: Column, char_class: CharacterClass) -> Column:
        def is_high_entropy(run: Column) -> Column:
            entropy = max_window_entropy(run, char_class.alphabet, options.window)
            return apply_allow_list(run, entropy >= char_class.min_entropy)

        runs = F.regexp_extract_all(
            candidate, F.lit(build_run_regex(char_class.alphabet)), 0
        )
        return F.exists(runs, is_high_entropy)

    def is_secret(match: Column) -> Column:
        conditions = (
            has_high_entropy_run(match.value, char_class)
            for char_class in options.classes
        )
        return apply_allow_list(match.value, reduce(or_, conditions))

    characters = "".join(char_class.alphabet for char_class in options.classes)
    return F.filter(find_match_spans(text, build_run_regex(characters)), is_secret)


def _build_char_class_regex(alphabet: str) -> str:
    return (
        "["
        + "".join(c if c.isalnum() else f"\\{c}" for c in sorted(set(alphabet)))
        + "]"
    )


def _label_matches(matches: Column, order: int, kind: str) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            match.start.alias("start"),
            F.lit(order).alias("order"),
            match.end.alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )
