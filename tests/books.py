"""Test dataset generators. All people, IDs and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimstrata.schemas import FEEDS, source_columns
from claimstrata.sources.inputs import DELIVERY_TABLES, INPUT_SCHEMAS, input_path

NAN, INFINITY = float("nan"), float("inf")

_SAMPLE_DATES = (
    "2025-01-31",
    "2025-03-02",
    "2025-03-03",
    "2025-3-9",
    " 2025-07-01 ",
    "\t2025-08-15\n",
    "2024-07-31T10:00:00",
    "2024-08-30 14:30",
    "2024-03-09",
    "2024-03",
    "2025",
    "1900-01-01",
    "1500-02-28",
    "2052-03-29",
    "2025-12-31",
    "2025-02-30",
    "03/09/2025",
    "20250309",
    "2025-03-09x",
    "soon",
    "",
    None,
)
_SAMPLE_AMOUNTS = (
    0.0,
    0.004,
    0.005,
    1.005,
    12.35,
    199.99,
    200.0,
    280.0,
    2499.995,
    2500.0,
    1.25e7,
    5e-4,
    -3.5,
    None,
)
_SAMPLE_CITIES = ("  élan  vale", "PORT O'NEIL-ON-SEA", "north end", "a\tb", "", None)
_SAMPLE_STATES = ("QN", " zu ", "qn", "QN\t", "Q", "", None)
_MEMBER_IDS = [f"M{i}" for i in range(12)] + ["m1", " M1", "", None]
_PROVIDER_IDS = [f"P{i}" for i in range(7)] + ["", None]

# Low-cardinality columns produce duplicate keys, records that revert to earlier values, and ties between groups.
_VALUES_BY_FEED = {
    "claims": (
        [f"C{i}" for i in range(150)] + ["", None, None, None],
        _MEMBER_IDS + ["M0"] * 6 + ["unknown"],
        _PROVIDER_IDS + ["P0"] * 4 + ["unknown"],
        _SAMPLE_DATES,
        ("A1", " a1", "B2", "C3", "D4,E5", "a||b", "", None),
        ("001", "01", "002", None),
        _SAMPLE_AMOUNTS,
        _SAMPLE_AMOUNTS,
        (
            "paid",
            "paid",
            " Paid ",
            "PAID",
            "denied",
            "DENIED",
            "pending",
            "paid\t",
            "void",
            "",
            None,
        ),
    ),
    "members": (
        _MEMBER_IDS,
        ("Ana Öst", " ana öst", "Ana Ost", 'Bo "B" Lind, Jr', " ", None),
        (
            "1985-06-14",
            "1985-6-14",
            "2015-12-31",
            "2016-01-01",
            "1901-01-01",
            "2026-01-01",
            "never",
            None,
        ),
        ("F", "M", "x", None),
        _SAMPLE_CITIES,
        _SAMPLE_STATES,
        ("GOLD", "GOLD", "gold", "BASIC", "", None),
    ),
    "providers": (
        _PROVIDER_IDS,
        ("Clinic, Ltd.", "  ", None),
        (" HOME-BASED nursing", "eye care", "Eye Care ", "", None),
        ("9000000001", "900-000", "", None),
        _SAMPLE_CITIES,
        _SAMPLE_STATES,
    ),
}

# The first delivery is older than the newest landed rows, so a high-water mark misses it.
_LANDED_AT = (
    datetime(2024, 4, 1, 6),
    datetime(2025, 4, 1, 6, 0, 0, 5),
    datetime(2025, 12, 31, 6),
    None,
)
_DELIVERED_AT = (
    datetime(2025, 12, 30, 6),
    datetime(2026, 1, 2, 6),
    datetime(2026, 2, 3, 6),
)

_RULES = (
    ("claims", "claim_id", "not_null", None, None, None, None),
    ("claims", "CLAIM_ID", "not_null", None, None, None, None),
    ("claims", "paid_amount", "between", 0.005, 200.0, None, None),
    ("claims", "billed_amount", "between", 0.0, None, None, None),
    ("claims", "billed_amount", "between", None, None, None, None),
    ("claims", "claim_id", "between", 0.0, None, None, None),
    ("claims", "claim_id", "regex", None, None, "^C1", None),
    ("claims", "claim_id", "regex", None, None, "(unclosed", None),
    ("claims", "paid_amount", "regex", None, None, "1", None),
    ("claims", "claim_status", "in_set", None, None, None, ["paid", None]),
    ("claims", "ingested_at", "in_set", None, None, None, ["x"]),
    ("members", "gender", "in_set", None, None, None, []),
    (
        "members",
        "plan_id",
        "contains_set",
        None,
        None,
        None,
        ["GOLD", "NONE", "NONE", None],
    ),
    ("members", "plan_id", "contains_set", None, None, None, []),
    ("members", "*", "columns_match", None, None, None, None),
    (
        "providers",
        "any",
        "columns_match",
        None,
        None,
        None,
        [None, *INPUT_SCHEMAS["providers"].names],
    ),
    ("providers", "npi", "check_digit", None, None, None, None),
    ("../_pharmacies", "id", "not_null", None, None, None, None),
)


def write_dataset(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            input_path(str(folder), name),
        )
    return str(folder)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate a few hundred rows of dirty data: duplicate and null keys, fractional cents, NaN and malformed lines."""
    rng = random.Random(seed)
    tables = {
        "feed_lines": [("other.csv", 2, "pharmacies", _DELIVERED_AT[0], "a,b")],
        "pending_months": [
            (date(2025, 3, 1),),
            (date(2025, 3, 1),),
            (date(2052, 3, 1),),
            (date(2023, 6, 1),),
        ],
        "quality_rules": [(rule_id, *rule) for rule_id, rule in enumerate(_RULES)],
    }
    for feed, num_records, rows_per_file in zip(
        FEEDS, (200, 14, 7), (50, 4, 2), strict=True
    ):
        records = [_generate_record(rng, feed) for _ in range(num_records)]
        records += rng.sample(records, num_records // 7)
        tables[feed] = [
            (*row, f"old_{rng.randrange(6)}.csv", rng.choice(_LANDED_AT), feed)
            for row in records
        ]
        tables[DELIVERY_TABLES[feed]] = []
        for day, delivered_at in enumerate(_DELIVERED_AT):
            for part in "ba":
                file = f"{feed}_{9 - day}{part}.csv"
                delivery = [
                    _generate_delivery_record(rng, feed, records)
                    for _ in range(rows_per_file)
                ]
                records += delivery
                tables[DELIVERY_TABLES[feed]] += [
                    (*row, file, line_no, delivered_at)
                    for line_no, row in enumerate(delivery, 2)
                ]
                lines = [
                    rng.choice([",".join(source_columns(feed)), "OTHER,HEADER"]),
                    "",
                    "  ",
                    ",",
                    "-- page --",
                ]
                lines += [_generate_csv_line(rng, row) for row in delivery]
                tables["feed_lines"] += [
                    (file, line_no, feed, delivered_at, text)
                    for line_no, text in enumerate(lines, 1)
                ]
    non_finite_amounts = [
        (NAN, 1.0),
        (-INFINITY, 1.0),
        (1.0, NAN),
        (1.0, INFINITY),
        (1.0, -INFINITY),
    ]
    for i, (billed, paid) in enumerate(non_finite_amounts):
        record = (f"N{i}", "M1", "P1", "2025-03-09", "A1", "001", billed, paid, "paid")
        tables["claims"].append((*record, "old_0.csv", _LANDED_AT[0], "claims"))
    tables["members"].append(
        ("M2", "Cy", "1970", "F", "x", "QN\n", "GOLD", "old_0.csv", None, "members")
    )
    return tables


def _generate_record(rng: random.Random, feed: str) -> tuple:
    return tuple(rng.choice(values) for values in _VALUES_BY_FEED[feed])


def _generate_delivery_record(
    rng: random.Random, feed: str, existing_records: Sequence[tuple]
) -> tuple:
    """Return a new record, a duplicate of an existing one, or an existing one with one column updated."""
    new = _generate_record(rng, feed)
    existing = rng.choice(existing_records)
    column = rng.randrange(1, len(new))
    return rng.choice(
        [new, existing, (*existing[:column], new[column], *existing[column + 1 :])]
    )


def _generate_csv_line(rng: random.Random, record: Sequence) -> str:
    fields = ["" if value is None else str(value).replace("\n", "") for value in record]
    quote_all = rng.random() < 0.2
    line = ",".join(
        '"' + text.replace('"', '\\"') + '"' if quote_all or "," in text else text
        for text in fields
    )
    malformed_lines = [
        line + ",",
        line + ",resent,2",
        fields[0],
        line.replace("280.0", "N/A").replace("200.0", "200"),
    ]
    return rng.choice([line] * 8 + malformed_lines)
