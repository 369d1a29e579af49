"""A small, fully synthetic laboratory export in which nearly every value is an edge case.

Values are sampled from short lists so that ties, duplicates and collisions are common.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LEAST, GREATEST = -(2**63), 2**63 - 1
NAN, INF = float("nan"), float("inf")

CHAIN_IDS = range(1000, 1300)
IDS = [LEAST, -201, -200, -1, *range(60), 99, 100, 2**53 + 1, GREATEST, *CHAIN_IDS]
FOREIGN_KEY_VALUES = [
    None,
    None,
    *[1] * 8,
    2,
    3,
    5,
    7,
    -1,
    -200,
    555,
    556,
    1100,
    LEAST,
    GREATEST,
    2**53 + 1,
]
TEXTS = [None, "", " ", "a", "A", "a ", "x'\"\n\\", "z" * 300, "\N{TEST TUBE}" * 3]
TEXTS += ["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"]
STATUSES = [None, "", "stored", "Stored", "stored ", "in_testing", "voided", "Voided"]
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 123456)
ARRIVAL_TIMES = [
    DST_GAP_TIME,
    DST_GAP_TIME + timedelta(hours=1),
    DST_GAP_TIME + timedelta(hours=1, microseconds=1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 24),
    datetime(2024, 11, 30, 23, 59, 59, 999999),
    datetime(2024, 12, 1),
    datetime(2024, 12, 20),
    datetime(2024, 12, 28, 12),
]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    *ARRIVAL_TIMES,
]
TABLE_NAMES = [
    "a.b",
    "a b",
    "A-B",
    "a_b",
    "\N{KELVIN SIGN}",
    "\N{TEST TUBE}",
    "k",
    "K",
    "t",
    "",
]
SCHEMAS = ["public"] * 5 + [
    "PUBLIC",
    "public ",
    "archive",
    "archive_1",
    "archive.\n",
    "audit",
]
LAB_TABLES = [
    "sites",
    "subjects",
    "specimens",
    "specimen_props",
    "readings",
    "Sites",
    "orders",
]
SETTINGS = [
    None,
    "",
    "null",
    "[]",
    '[{"protocol": "x"}]',
    '"{}"',
    "{}",
    ' {"protocol": "a\\"b\\u00e9", "cycles": -0, "reagent": {"lot": "007"}}\n',
    '{"protocol": 5, "cycles": "5", "reagent": {"lot": 7}}',
    '{"Protocol": "x", "cycles": 5.0, "reagent": "lot"}',
    '{"reagent": [{"lot": "1"}], "cycles": 2147483647, "protocol": ""}',
    '{"protocol": null, "cycles": 2147483648, "reagent": null}',
    '{"protocol": {"a": 1}, "cycles": 1e2, "seal": [1]}',
    '{"x": 1, "x": 2, "cycles": -2147483648, "reagent.lot": "no"}',
    '{"protocol": {"x": 1, "x": 2}, "cycles": 3, "reagent": {"y": 1, "y": 2, "lot": "L"}}',
    '{"reagent": {"lot": {"x": 1, "x": 2}}, "cycles": 4, "protocol": "after"}',
    '{"cycles": 99999999999999999999999999999999999999999, "protocol": "big"}',
    '{"protocol": "x"} and more',
    '{"protocol": "x"},{"seal": "0"}]',
    '{"protocol": "x"}{"protocol": "y"}',
    "{'protocol': 'x'}",
    '{"protocol": "x"',
    '{"protocol": "x", "cycles": 07}',
    '{"protocol": "x", "other": {"a": tru}}',
    '{"protocol": "x", "other": "\\q"}',
    '{"protocol": "line\nbreak"}',
]
VOLUME_TEXTS = [
    None,
    "",
    "  ",
    "2",
    " 2.5 ",
    "007.1000",
    "9" * 14,
    "9" * 15,
    "1.23456",
    "2,5",
]
VOLUME_TEXTS += ["1e2", "-1", "+1", ".5", "5.", "3\n", "\t3", "２", "NaN"]

TEXT = pa.string()
BIGINT = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")
VOLUME_TYPE = pa.decimal128(18, 4)
VOLUMES = [
    None,
    Decimal(0),
    Decimal("-0.0001"),
    Decimal("2.5"),
    Decimal("99999999999999.9999"),
]

SPECIMEN_COLUMNS = {
    "id": (BIGINT, FOREIGN_KEY_VALUES),
    "barcode": (TEXT, TEXTS),
    "subject_id": (BIGINT, FOREIGN_KEY_VALUES),
    "parent_id": (BIGINT, [*FOREIGN_KEY_VALUES, *range(60)]),
    "site_id": (BIGINT, [None, 1, 1, 2, 99]),
    "kind": (TEXT, [None, "plasma", "plasma", "Plasma", "plasma ", "serum"]),
    "status": (TEXT, STATUSES),
    "volume_ml": (VOLUME_TYPE, VOLUMES),
    "note": (TEXT, TEXTS),
    "collected_at": (TIME, TIMES),
    "updated_at": (TIME, TIMES),
}
COLUMN_CATALOG = {
    "table_catalog": (TEXT, ["one", "two", "Two"]),
    "table_schema": (TEXT, SCHEMAS),
    "table_name": (TEXT, TABLE_NAMES),
    "column_name": (TEXT, ["id", "id", "ID", " id", "kit_id", "a.b"]),
    "ordinal_position": (INT, [1, 2, 9]),
    "is_nullable": (TEXT, ["YES", "NO"]),
    "data_type": (
        TEXT,
        ["bigint", "numeric", "Numeric", "text", "ARRAY", "date", "real", "bytea"],
    ),
    "character_maximum_length": (INT, [None, None, 3]),
    "numeric_precision": (INT, [None, 38, 39]),
    "numeric_scale": (INT, [None, 0]),
}
COLUMNS = {
    "catalog_tables": {
        "table_catalog": (TEXT, ["one", "two", "Two"]),
        "table_schema": (TEXT, [None, *SCHEMAS]),
        "table_name": (TEXT, [*TABLE_NAMES, "bare"]),
        "table_type": (TEXT, [None, *["BASE TABLE"] * 4, "VIEW", "base table"]),
    },
    "catalog_columns": COLUMN_CATALOG,
    "catalog_columns_prev": COLUMN_CATALOG,
    "sites": {
        "id": (BIGINT, [1, 2, 3]),
        "site_code": (TEXT, [None, "007", "7"]),
        "site_name": (TEXT, [None, "North"]),
        "territory": (TEXT, TEXTS),
        "opened_on": (pa.date32(), [None, date(1900, 1, 1)]),
        "active": (pa.bool_(), [None, True, False]),
    },
    "subjects": {
        "id": (BIGINT, [LEAST, -1, 1, 2, 3, 5, 7, GREATEST]),
        "subject_code": (TEXT, TEXTS),
        "site_id": (BIGINT, FOREIGN_KEY_VALUES),
        "birth_date": (pa.date32(), [None, date(1900, 1, 1)]),
        "consent": (
            TEXT,
            [None, "given", "withdrawn", "withdrawn", "Withdrawn", "withdrawn "],
        ),
        "enrolled_at": (TIME, TIMES),
    },
    "specimens": {**SPECIMEN_COLUMNS, "freezer": (TEXT, TEXTS)},
    "specimens_prev": SPECIMEN_COLUMNS,
    "specimen_extracts": {
        "change_no": (BIGINT, range(-500, 500)),
        "batch_no": (INT, [-1, 1, 1, 1, 2, 3, *range(4, 30)]),
        "landed_at": (TIME, ARRIVAL_TIMES),
        **SPECIMEN_COLUMNS,
    },
    "specimen_fixes": {
        "fix_no": (BIGINT, range(-500, 500)),
        "specimen_id": (BIGINT, FOREIGN_KEY_VALUES),
        "status": (TEXT, STATUSES),
        "note": (TEXT, TEXTS),
        "volume_text": (TEXT, VOLUME_TEXTS),
        "entered_at": (TIME, TIMES),
    },
    "specimen_props": {
        "specimen_id": (BIGINT, FOREIGN_KEY_VALUES[2:]),
        "prop_name": (
            TEXT,
            ["tube", "Tube", "fasting", "thaw_count", "box", "", "other"],
        ),
        "layer": (INT, [-1, 1, 2, 4]),
        "prop_value": (TEXT, [None, None, "", "007", "x"]),
    },
    "instrument_runs": {
        "id": (BIGINT, [0]),
        "run_uuid": (TEXT, TEXTS),
        "site_id": (BIGINT, FOREIGN_KEY_VALUES),
        "passed": (pa.bool_(), [None, True, False]),
        "plates": (pa.int16(), [None, -32768, 32767]),
        "wells": (INT, [None, -(2**31), 96]),
        "temperature": (pa.float32(), [None, 36.5, 1e38]),
        "drift": (pa.float64(), [None, 1e300, -1e-300, 0.1]),
        "reagent_ml": (VOLUME_TYPE, VOLUMES),
        "settings": (TEXT, SETTINGS),
        "trace": (pa.binary(), [None, b"", b"\x00\xff", b"t" * 40_000]),
        "run_date": (pa.date32(), [None, date(2024, 2, 29)]),
        "started_at": (TIME, TIMES),
        "uploaded_at": (
            pa.timestamp("us", "UTC"),
            [None, DST_GAP_TIME.replace(tzinfo=UTC)],
        ),
        "gain": (pa.decimal128(38, 18), [None, Decimal("1e-18"), Decimal("9" * 20)]),
        "channels": (pa.list_(INT), [None, [], [None], [450, None, 450]]),
    },
    "readings": {
        "specimen_id": (BIGINT, FOREIGN_KEY_VALUES),
        "run_id": (BIGINT, [None, 1, 1, 1, 1, 3, 777]),
        "site_code": (
            TEXT,
            [None, "", "007", "007", "7", " 7", "1e2", "a/b=c%20", "null"],
        ),
        "analyte": (TEXT, [None, "ALT", "ALT", "ALT", "alt"]),
        "result_value": (pa.float64(), [None, NAN, INF, -INF, 0.0, -0.0, 1.5]),
        "unit": (TEXT, [None]),
        "flag": (TEXT, [None, "", "H"]),
        "measured_at": (TIME, TIMES),
        "recorded_at": (TIME, ARRIVAL_TIMES),
        "remark": (TEXT, TEXTS),
    },
    "orders": {
        "o_orderkey": (BIGINT, range(1000)),
        "o_custkey": (BIGINT, [None, *range(12)]),
        "o_totalprice": (pa.float64(), [None, NAN, INF, -INF, -2.25, 10.5]),
    },
    "customer": {
        "c_custkey": (BIGINT, range(10)),
        "c_nationkey": (INT, [None, 0, 1, 2, 3, 9]),
    },
    "nation": {"n_nationkey": (INT, range(4)), "n_name": (TEXT, ["A", "B", "C"])},
}
UNIQUE_KEYS = {
    "catalog_columns": ["table_catalog", "table_schema", "table_name", "column_name"],
    "sites": ["id"],
    "subjects": ["id"],
    "specimen_extracts": ["change_no"],
    "specimen_fixes": ["fix_no"],
    "specimen_props": ["specimen_id", "prop_name", "layer"],
    "orders": ["o_orderkey"],
    "customer": ["c_custkey"],
    "nation": ["n_nationkey"],
}


def tables(seed: int = 1) -> dict[str, pa.Table]:
    """Generate all tables, respecting the few constraints that the real export guarantees."""
    rng = random.Random(seed)

    def generate_row(table: str, **overrides) -> dict:
        return {
            name: rng.choice(pool) for name, (_, pool) in COLUMNS[table].items()
        } | overrides

    def mutate_row(table: str, row: Mapping, column_names: Sequence[str]) -> dict:
        name = rng.choice(column_names)
        return {**row, name: generate_row(table)[name]}

    rows = {table: [generate_row(table) for _ in range(150)] for table in COLUMNS}
    rows["specimens"] = _generate_specimens(generate_row)
    rows["instrument_runs"] = [
        generate_row("instrument_runs", id=run_id, settings=text)
        for run_id, text in enumerate(SETTINGS)
    ]
    rows["subjects"].append(generate_row("subjects", id=4242, consent="withdrawn"))

    value_columns = list(SPECIMEN_COLUMNS)[1:]
    shared_specimens = rng.sample(rows["specimens"][:68], 50) + rows["specimens"][68:]
    rows["specimens_prev"] = [
        *rows["specimens_prev"][:12],
        *[mutate_row("specimens", row, value_columns) for row in shared_specimens[:30]],
        *shared_specimens[20:],
        *shared_specimens[40:45],
    ]
    rows["specimen_extracts"] += [
        generate_row("specimen_extracts", **mutate_row("specimens", row, value_columns))
        for row in rng.choices(shared_specimens[15:30], k=150)
    ]
    duplicate_readings = rng.choices(rows["readings"], k=250)
    rows["readings"] += duplicate_readings[:50] + [
        mutate_row("readings", row, ["recorded_at", "recorded_at", "result_value"])
        for row in duplicate_readings
    ]

    lab_namespace = {"table_catalog": "lab", "table_schema": "public"}
    rows["catalog_tables"] += [
        {**lab_namespace, "table_name": name, "table_type": "BASE TABLE"}
        for name in LAB_TABLES
    ]
    rows["catalog_columns"] += [
        generate_row(
            "catalog_columns", **lab_namespace, table_name="specimens", column_name=name
        )
        | {"character_maximum_length": rng.choice([None, 0, 3, 6])}
        for name in [*SPECIMEN_COLUMNS, "NOTE", "batch_no"]
    ]
    for table, key in UNIQUE_KEYS.items():
        rows[table] = list(
            {tuple(map(row.get, key)): row for row in rows[table]}.values()
        )
    previous_columns = rng.sample(
        rows["catalog_columns"], len(rows["catalog_columns"]) - 25
    )
    rows["catalog_columns_prev"] = previous_columns[30:] + [
        mutate_row("catalog_columns", row, list(COLUMN_CATALOG)[4:])
        for row in previous_columns[:30]
    ]
    del rows["catalog_columns"][:15]
    for table in (
        "catalog_tables",
        "catalog_columns",
        "catalog_columns_prev",
        "specimen_extracts",
    ):
        rows[table] += rng.choices(rows[table], k=40)

    return {
        table: pa.Table.from_pylist(
            rng.sample(rows[table], len(rows[table])),
            pa.schema({name: data_type for name, (data_type, _) in columns.items()}),
        )
        for table, columns in COLUMNS.items()
    } | _generate_journal(rng)


def _generate_journal(rng: random.Random) -> dict[str, pa.Table]:
    """Generate a journal with duplicate entries, tied commit times and rolled-back or open transactions."""
    journaled_tables = ["subjects", "specimens", "specimen_props", "readings"]
    columns = {
        "txn_id": (pa.int64(), range(30)),
        "table_name": (pa.string(), [*journaled_tables, "Specimens"]),
        "op": (pa.string(), ["put", "put", "delete", "Delete"]),
        **{
            name: spec
            for table in journaled_tables
            for name, spec in COLUMNS[table].items()
        },
    }
    del columns["id"]
    arrays = {
        name: pa.array(rng.choices(pool, k=400), t)
        for name, (t, pool) in columns.items()
    }
    entries = pa.table({"entry_no": range(400), **arrays})
    commit_times = pa.array(
        rng.choices([None, *ARRIVAL_TIMES[:4]], k=25), pa.timestamp("us")
    )
    return {
        "source_journal": pa.concat_tables([entries, entries.slice(0, 40)]),
        "source_transactions": pa.table(
            {"txn_id": range(25), "committed_at": commit_times}
        ),
    }


def _generate_specimens(generate_row: Callable[..., dict]) -> list[dict]:
    """Generate specimens with random parent links, two cycles and a long parent-child chain.

    The chain's root belongs to a subject who withdrew consent, and its leaf is ``in_testing``.
    """
    specimens = {key: generate_row("specimens", id=key) for key in IDS}
    for key, parent_id in {1: None, 10: 10, 11: 12, 12: 13, 13: 11, 14: 13}.items():
        specimens[key]["parent_id"] = parent_id
    specimens[14]["status"] = "in_testing"
    specimens[12]["subject_id"] = 4242
    for key in CHAIN_IDS:
        specimens[key] |= {"parent_id": key - 1, "status": "stored", "subject_id": None}
    specimens[CHAIN_IDS[0]]["subject_id"] = 4242
    specimens[CHAIN_IDS[-1]]["status"] = "in_testing"
    return list(specimens.values())


def write(folder: Path, tables_by_name: Mapping[str, pa.Table]) -> str:
    for name, table in tables_by_name.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
