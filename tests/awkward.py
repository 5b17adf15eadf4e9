"""A small synthetic dataset covering the edge cases that the schema allows.

All values, including the corrupted text, are generated for the tests. The data has skewed keys,
many ties, unknown IDs and statuses, blank strings, DST transition times, and extreme numbers.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import exported

ZONES = ["Valdorsia"] * 4 + [
    "VALDORSIA",
    "Capo Zefrino",
    "Èrmola",
    "NA",
    "",
    " padded ",
    "😀",
    "ｚ",
]
SERVICES = ["Hedge care"] * 3 + ["Pest check", "hedge care", "Pond cleaning"]
SUPPLIES = ["Hand tools", "Compost, mulch", "Pots", ""]
NAMES = [
    "Alfa",
    "alfa",
    "Bel\N{LATIN SMALL LETTER U WITH GRAVE}",
    "Belu\N{COMBINING GRAVE ACCENT}",
    'Casa "Verde", S.r.l.',
    "two\r\nlines\nor\rthree",
    "back\\slash\\",
    "#1 {braces}",
    "NA",
    "",
    " outer ",
    "long " * 600,
]
DAYS = [
    *(date(2025, 5, day) for day in (1, 2, 3, 4, 17, 30, 31)),
    date(2024, 2, 29),
    date(2024, 5, 31),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 3, 30),
    date(2025, 6, 1),
    date(2025, 10, 26),
    date(2025, 12, 10),
]
AMOUNTS = [None, "0", "10", "10", "20.5", "-30.01", "499.99", "9999999999999999.99"]
MINUTES = [None, 0, -5, 1, 30, 30, 59, 60, 180, 181, 360, 361, 3_000, 2**31 - 1]
PADDING = [" ", "\t", "\r\n", "\xa0", "\x1f\x85", "\N{IDEOGRAPHIC SPACE}"]
DIRTY_VALUES = {
    4: ["2026-02-30 10:00", "2026-1-5 8:00", "2026-03-29 02:30", "0000-01-01 00:00"]
    + ["0001-01-01 00:00", "1582-10-10 12:00", "9999-12-31 23:59", "2026-01-05 24:00"]
    + ["2026-01-05 08:00:00", "2026-01-05T08:00"],
    5: [
        "1.234,56",
        "12,5",
        "12.505",
        "-0.005",
        "1e2",
        ",5",
        "5.",
        "1e16",
        "NaN",
        "n.d.",
        "١٢",
    ],
    6: ["45.0", "47.5", "4.5e1", "45,0", "+7", "2147483648", "1h30", "-0"],
    7: ["ANNULLATA", "In Ritardo", "in  ritardo", "sospesa", "PERCHÉ " * 400],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of each edge-case table, keyed by file name."""
    rng = random.Random(seed)
    customers = [(f"CL{n}", rng.choice(ZONES), rng.choice(DAYS)) for n in range(1, 120)]
    suppliers = [
        (f"FR{n}", rng.choice(NAMES), rng.choice(SUPPLIES), rng.choice(ZONES))
        for n in range(1, 60)
    ]
    operators = [("OP1", "Valdorsia", "Hedge care")]
    operators += [
        (f"OP{n}", rng.choice(ZONES), rng.choice(SERVICES)) for n in range(2, 60)
    ]
    requests = [_generate_request(rng, number) for number in range(600)]
    incoming_requests = requests[:40] + [
        _generate_request(rng, number) for number in range(560, 1_000)
    ]
    return {
        "dim_customers": customers,
        "dim_suppliers": suppliers,
        "dim_operators": operators,
        "fact_requests": requests,
        "raw_customers": _generate_raw_export(
            rng, customers, {1: ZONES, 2: ["2026-02-30", "0001-01-01"]}
        ),
        "raw_suppliers": _generate_raw_export(rng, suppliers, {1: NAMES, 3: ZONES}),
        "raw_operators": _generate_raw_export(rng, operators, {1: ZONES, 2: SERVICES}),
        "raw_requests": _generate_raw_export(rng, incoming_requests, DIRTY_VALUES),
        "service_zones": [
            ("Valdorsia",),
            ("Capo Zefrino",),
            ("Nowhere",),
            ("valdorsia",),
        ],
        "service_types": [
            ("Hedge care", 60, 180, ["Hand tools", "Pots", "Pots", None]),
            ("Pest check", 30, 30, []),
        ],
        "name_words": [
            ("Bottega", "prefix", "Pots"),
            ("Bottega", "prefix", "Hand tools"),
            ('La "Vanga"', "prefix", "Hand tools"),
            ("Rossi", "surname", None),
            ("D'Amò", "surname", None),
            ("& Figli", "legal_form", None),
        ],
    }


def _generate_request(rng: random.Random, number: int) -> tuple:
    def generate_skewed_key(prefix: str, max_id: int) -> str:
        return f"{prefix}{1 if rng.random() < 1 / 3 else rng.randint(2, max_id)}"

    time_of_day = timedelta(
        hours=rng.choice([0, 2, 2, 3, 9, 23]),
        minutes=rng.choice([0, 30, 30, 59]),
        seconds=rng.choice([0, 0, 0, 0, 29.000001]),
    )
    amount = rng.choice(AMOUNTS)
    return (
        f"RQ{number}",
        generate_skewed_key("CL", 130),
        generate_skewed_key("FR", 64),
        generate_skewed_key("OP", 64),
        datetime.fromordinal(rng.choice(DAYS).toordinal()) + time_of_day,
        amount and Decimal(amount),
        rng.choice(MINUTES),
        rng.choice(
            ["completata"] * 5 + ["annullata"] * 3 + ["in ritardo"] * 2 + ["ANNULLATA"]
        ),
    )


def _generate_raw_export(
    rng: random.Random, rows: list[tuple], dirty_values: dict[int, list[str]]
) -> list[tuple]:
    """Export rows as text, randomly dropping, duplicating or corrupting any but the first."""

    def corrupt_cell(col_index: int, cell: str | None) -> str | None:
        draw = rng.random()
        if draw < 0.02:
            return rng.choice([None, "", " ", f"{cell}0", str(cell).lower()])
        if draw < 0.12 and col_index in dirty_values:
            return rng.choice(dirty_values[col_index])
        if draw > 0.9 and cell:
            return rng.choice(PADDING) + cell + rng.choice(PADDING)
        return cell

    sampled_rows = [
        exported(row)
        for row in rows[1:]
        for _ in range(rng.choice([0, 2, 3] + [1] * 12))
    ]
    num_columns = len(rows[0])
    blank_rows = [
        (None,) * num_columns,
        (None,) * num_columns,
        ("",) * num_columns,
        (" ",) * num_columns,
    ]
    corrupted_rows = [
        tuple(corrupt_cell(col_index, cell) for col_index, cell in enumerate(row))
        for row in sampled_rows
    ]
    return [exported(rows[0]), *corrupted_rows, *blank_rows]
