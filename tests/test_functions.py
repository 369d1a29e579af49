"""Tests for column expressions and the small operators built on them."""

import json
import random
import statistics
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablemirror.functions import names, times
from tablemirror.functions.numbers import floor_div, parse_plain_decimal
from tablemirror.operators.flatten import JsonMember, unpack_json
from tablemirror.operators.medians import compute_exact_medians
from tests.support import make_df


def applied(spark, data_type, function, values):
    df = make_df(spark, f"value {data_type}", *[[value] for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            lambda schema: names.qualified_name(schema, F.lit("t")),
            {"a b": "a b.t", None: None},
        ),
        (
            names.strip_schema,
            {"public.a.b": "a.b", "items": "items", "a.": "", None: None},
        ),
        (
            names.target_name,
            {
                "Plate-Map": "plate_map",
                " a": "_a",
                "İ\N{KELVIN SIGN}": "__",
                "\U0001f9ea": "_",
            },
        ),
        (
            lambda value: names.like_match(value, "old_%"),
            {"old1": True, "old_": True, "old": False, "OLD_1": False, None: None},
        ),
        (
            lambda value: names.like_match(value, r"old\_%"),
            {"old1": False, "old_1": True},
        ),
        (
            lambda text: parse_plain_decimal(text, DecimalType(4, 1)),
            {"007.5": Decimal("7.5"), "999": Decimal(999)}
            | dict.fromkeys(
                ["1000", "1.25", "1e1", "-1", ".5", "5.", "5\n", "５", "", None]
            ),
        ),
    ],
)
def test_string_functions(spark, function, expected):
    assert applied(spark, "string", function, expected) == expected


def test_floor_div_is_exact(spark):
    values = [-(2**63), -101, -100, -1, 0, 99, 100, 2**53 + 7, 2**63 - 1]
    actual = applied(spark, "bigint", lambda value: floor_div(value, 100), values)
    assert actual == {value: value // 100 for value in values}


def test_timestamp_ntz_functions_ignore_session_timezone_dst_gap(spark):
    in_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    before_gap = datetime(2024, 3, 10, 1)
    result_df = make_df(
        spark, "early timestamp_ntz, late timestamp_ntz", (before_gap, in_gap)
    ).select(
        times.hour_start(F.col("late")),
        times.seconds_between(F.col("early"), F.col("late")),
    )
    assert tuple(result_df.first()) == (datetime(2024, 3, 10, 2), 5400.000001)


def random_json(rng, depth=0):
    """Generate JSON with mixed value types in the extracted fields and duplicates of other keys."""
    if depth and rng.random() < 0.3 * depth:
        leaves = [
            '"x"',
            '"7"',
            '"\\n\\u00e9\\""',
            '""',
            "7",
            "-0",
            "7.0",
            "7e0",
            "3000000000",
        ]
        return rng.choice([*leaves, "null", "true", "[]"])
    if rng.random() < 0.15:
        return f"[{random_json(rng, depth + 1)}, {random_json(rng, depth + 1)}]"
    members = rng.sample(
        ["text", "number", "inner", "Text", "other", "other", "seal"], 4
    )
    return (
        "{"
        + ", ".join(f'"{name}": {random_json(rng, depth + 1)}' for name in members)
        + "}"
    )


def reference_unpack_json(text):
    try:
        document = json.loads(text)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return False, None, None, None
    inner = document["inner"] if isinstance(document.get("inner"), dict) else {}
    top_text = document.get("text")
    number = document.get("number")
    inner_text = inner.get("text")
    return (
        True,
        top_text if isinstance(top_text, str) else None,
        number if type(number) is int and abs(number) < 2**31 else None,
        inner_text if isinstance(inner_text, str) else None,
    )


def test_unpack_json_matches_strict_json_parser(spark):
    rng = random.Random(0)
    payloads = [random_json(rng) for _ in range(3_000)]
    # Add deliberately corrupted copies as synthetic malformed input.
    for payload in payloads[:2_000]:
        offset = rng.randrange(len(payload) + 1)
        mutation = rng.choice(["", " ", ",", "}", "]", "{", '"', "'", "\\", "\n", "0"])
        payloads.append(
            payload[:offset] + mutation + payload[offset + rng.randrange(2) :]
        )
    members = {
        "text": JsonMember(("text",), "string"),
        "number": JsonMember(("number",), "int"),
        "inner_text": JsonMember(("inner", "text"), "string"),
    }
    result_df = unpack_json(
        make_df(spark, "id int, doc string", *enumerate(payloads)), "doc", members
    )
    mismatches = [
        (payloads[r.id], r)
        for r in result_df.collect()
        if r[1:] != reference_unpack_json(payloads[r.id])
    ]
    assert sorted(mismatches, key=lambda case: len(case[0]))[:3] == []


def test_exact_medians(spark):
    rng = random.Random(0)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "ties": [1.0] * 3_000 + [5.0] * 3_000,
        "large even": [rng.expovariate(1) for _ in range(20_000)],
        None: [float(rng.randrange(5_000)) for _ in range(20_001)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = make_df(
        spark, "part string, value double", *rows, ("all null", None)
    ).repartition(13)
    actual = dict(compute_exact_medians(df, "part", "value").collect())
    assert actual == {
        group: statistics.median(values) for group, values in groups.items()
    }
