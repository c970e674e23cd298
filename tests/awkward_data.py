"""Small input tables covering the edge cases most likely to break a job.

All passengers, malformed lines and invalid numbers are synthetic. Unlike in the standard tables,
survivors are the majority class.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from typing import Any

from quayside.plans.tables import LABELLED_SCHEMA

Record = dict[str, Any]

INT_MAX = 2**31 - 1
START = datetime(2024, 3, 1, tzinfo=timezone.utc)

EDGE_CASE_NAMES = ["No Title", "St. Clair, Mr. Bo", "Åmr. Éa", 'Say "Dr." Who']
EDGE_CASE_VALUES = {
    "survived": [None, 2, -1, 10],
    "pclass": [None, -1, 0, 4, 17],
    "name": [None, "", *EDGE_CASE_NAMES, "x" * 5000, "😀"],
    "sex": [None, "", "Male", " male", "female "],
    "age": [
        None,
        -1.0,
        -0.5,
        0.0,
        14.0,
        28.0,
        100.0,
        3e9,
        math.nextafter(15, 0),
        5e-324,
    ],
    "sibsp": [None, -1, INT_MAX],
    "parch": [None, -1, 1, INT_MAX],
    "ticket": [None, "", "blk 1", "BLK 1 "],
    "fare": [None, -7.5, 0.0, 7.5, 112.5, 150.0, 1e15, math.nextafter(22.5, 0)],
    "cabin": ["", "C1 C2", "c1", "～", "😀"],
    "embarked": [None, "", "s", "C ", "X", "～", "😀"],
}
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        " 7 ",
        "+1",
        "-3",
        "007",
        "1.0",
        "5.",
        ".5",
        "3.3e1",
        "1E-2",
        ".",
        "e5",
        "1e999",
    ),
    *(
        "NaN",
        "Infinity",
        "20d",
        "0x10",
        "1_0",
        "31,5",
        "\t4",
        "٣",
        "2147483648",
        "9" * 20,
    ),
]
MALFORMED_LINES = [
    *("", "   ", ",,,,,,,,,,,", "1,2,3", "1,0,3,a,male,1,0,0,t,1,,S,extra"),
    '1,0,3,"Unclosed, Mr. Al,male,1,0,0,t,1,,S',
    '1,0,3,a,male,1,0,0,t,1,,"S',
    '1,0,3,Bare "quote",male,1,0,0,t,1,,S',
    '1,0,3,"After"text,male,1,0,0,t,1,,S',
    '1,0,3, "Padded",male,1,0,0,t,1,,S',
    '"7","1","2","""",""," 3 ",0,0,"\\","1e1","a""""b",","',
]


def make_passenger(
    rng: random.Random, passenger_id: int, oddness: float = 0.04
) -> Record:
    """Generate a realistic passenger. ``oddness`` is the per-column probability of an edge case."""
    pclass = rng.choice([1, 2, 3, 3])
    is_female = rng.random() < 0.5
    title = rng.choice(
        ["Mrs", "Miss", "Mme", "Lady"] if is_female else ["Mr", "Mr", "Master", "Dr"]
    )
    row = {
        "passengerid": passenger_id,
        "survived": int(rng.random() < 0.75 + 0.3 * is_female - 0.13 * pclass),
        "pclass": pclass,
        "name": f"Family{rng.randrange(40)}, {title}. Given",
        "sex": "female" if is_female else "male",
        "age": rng.choice(
            [None, rng.randrange(1, 160) / 2, round(rng.uniform(0, 80), 2)]
        ),
        "sibsp": rng.choice([0, 0, 1, 2]),
        "parch": rng.choice([0, 0, 0, 1]),
        "ticket": rng.choice(
            ["BLK 1", f"T{rng.randrange(60)}", f"T{rng.randrange(900)}"]
        ),
        "fare": rng.choice(
            [None, 8.05, *(round(rng.uniform(1, 160), 4) for _ in range(4))]
        ),
        "cabin": rng.choice([None, None, f"C{rng.randrange(60)}"]),
        "embarked": rng.choice("SCCQ"),
    }
    overrides = {
        key: rng.choice(values)
        for key, values in EDGE_CASE_VALUES.items()
        if rng.random() < oddness
    }
    return {**row, **overrides}


def to_text_fields(rng: random.Random, row: Record) -> list[str | None]:
    """Convert the values of ``row`` to strings, randomly replacing a few with edge-case numbers."""
    return [
        (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.03
            else None if value is None else str(value)
        )
        for value in row.values()
    ]


def format_csv_line(fields: list[str | None]) -> str:
    """Format ``fields`` as a CSV line, quoting where needed."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    labelled_ids = [-(2**63), -5, 0, 2**63 - 1, *range(1, 900)]
    unlabelled = [make_passenger(rng, 2**40 + n) for n in range(250)]
    positional = [
        to_text_fields(rng, make_passenger(rng, n // 2)) for n in range(300)
    ] + [[None] * 12]
    return {
        "passengers": [
            make_passenger(rng, passenger_id) for passenger_id in labelled_ids
        ],
        "passengers_unlabelled": unlabelled,
        "manifest_lines": _make_uploads(rng),
        "positional_labelled": [_to_positional_record(fields) for fields in positional],
        "positional_unlabelled": [
            _to_positional_record([first, *rest]) for first, _, *rest in positional
        ],
        "passenger_updates": _simulate_deliveries(
            rng, [_make_update(rng, n) for n in range(500)]
        ),
        "outcome_reports": _simulate_deliveries(
            rng, [_make_outcome_report(rng, n) for n in range(400)]
        ),
    }


def _to_positional_record(fields: list[str | None]) -> Record:
    return {f"_c{position}": field for position, field in enumerate(fields)}


def _make_uploads(rng: random.Random) -> list[Record]:
    header = ",".join(LABELLED_SCHEMA.names)
    clean_lines = [
        format_csv_line(list(make_passenger(rng, n, oddness=0).values()))
        for n in range(40)
    ]
    dirty_lines = [
        format_csv_line(to_text_fields(rng, make_passenger(rng, rng.randrange(500))))
        for _ in range(700)
    ]
    files = [
        [header],
        [header.upper(), *clean_lines, *clean_lines[:5]],
        [' Id ,"a,b",,,,,,,,,,', *clean_lines[:20]],
        ["not a header", *MALFORMED_LINES, header],
        [header, *dirty_lines],
    ]
    lines = [
        {
            "upload_id": upload_id,
            "line_no": line_no,
            "received_at": START,
            "line_text": text,
        }
        for upload_id, file in enumerate(files)
        for line_no, text in enumerate(file, start=1)
    ]
    headerless_upload = {
        "upload_id": 9,
        "line_no": 2,
        "received_at": START,
        "line_text": clean_lines[0],
    }
    rng.shuffle(lines)
    return [*lines, headerless_upload]


def _random_timestamp(rng: random.Random) -> datetime | None:
    midnight = START + timedelta(days=rng.randrange(4))
    before_midnight = midnight - timedelta(microseconds=1)
    return rng.choice([None, midnight, before_midnight, midnight.replace(hour=13)])


def _make_update(rng: random.Random, update_id: int) -> Record:
    passenger_id = rng.choice([5, rng.randrange(1, 100), rng.randrange(1, 1500)])
    return {
        "update_id": update_id,
        **make_passenger(rng, passenger_id),
        "changed_at": _random_timestamp(rng),
    }


def _make_outcome_report(rng: random.Random, report_id: int) -> Record:
    return {
        "report_id": report_id,
        "passengerid": rng.choice(
            [None, 2**40, *(2**40 + rng.randrange(280) for _ in range(6))]
        ),
        "survived": rng.choice([None, 2, 0, 0, 0, 1, 1, 1]),
        "reported_at": _random_timestamp(rng),
    }


def _simulate_deliveries(rng: random.Random, messages: list[Record]) -> list[Record]:
    """Add arrival times and shuffle the messages, delivering some twice and one many times."""
    received = [
        {**m, "received_at": START + timedelta(hours=rng.randrange(400))}
        for m in messages
    ]
    deliveries = [*received, *rng.sample(received, 40), *[received[3]] * 200]
    rng.shuffle(deliveries)
    return deliveries
