"""Small edge-case datasets. All names, numbers and corrupt values are synthetic test data."""

import random
from datetime import date, timedelta

from adtally.schemas import CAMPAIGN_COLUMNS, REQUIRED_COLUMNS
from tests.support import (
    CSV_HEADER,
    make_conversion,
    csv_line,
    make_touch,
    update,
    make_zip_archive,
)

LABELS = {
    "company": [
        *["Acme", "Acme", "Acme", "ACME ", "Café", "Cafe\u0301", "cafe"],
        *['Say "Hi", Ltd.', "", "\U0001f600", "\uff21"],
    ],
    "campaign_type": ["Email", "Email", "Search", "search", ""],
    "target_audience": ["Adults", "Adults", "Adults", "Teens", "NA"],
    "duration": [
        *["30 days", "1 day", "4 weeks", "45", "30days", "-5 days", " 7 days"],
        *["0 days", "3660 days", "3661 days", "9999999999 d"],
    ],
    "channel_used": ["Web", "Web", "Web", "Video", "Video", "Web ", "", "A > B"],
    "location": ["North", "South", "back\\slash", "x" * 51],
    "language": ["English", "日本語", "\U0001f600" * 30],
    "customer_segment": ["Retail", "Retail", "Retail", "Hikers, Campers"],
}
NUMBERS = {
    "conversion_rate": ["0.04", "0.1", "1.25", "0.0005", "-99.9999"],
    "acquisition_cost": [
        "4999.99",
        "5000",
        "10000",
        "15000",
        "15000",
        "16174",
        "0",
        "-120",
        "-1000",
        "9999999.99",
    ],
    "roi": [
        "8",
        "8",
        "8",
        "0",
        "-0.1",
        "-0.5",
        "2.5",
        "3.125",
        "2.125",
        "-1.005",
        "9999.9999",
    ],
    "clicks": [23, 100, 0, -1, 16000, 2**31 - 1],
    "impressions": [160, 160, 1000, 0, 1, -160],
    "engagement_score": [0, 1, 5, 10],
}
EDGE_CASE_TEXT = [
    *["", " ", "NA", "null", "NaN", "TBD", "1,204", "4%"],
    *[
        " 12 ",
        "+007",
        ".04",
        "5.",
        "1e2",
        "2.5E-3",
        "1e30",
        "\t3",
        "3.00005",
        "-3.00005",
        "2147483648",
        "\u0663",
    ],
]
EDGE_CASE_DATES = [
    "2023-02-30",
    "12/31/2023",
    "31/12/2023",
    "01.02.2023",
    "2023/03/04",
    " 2024-02-29 ",
    "2023-1-5",
    "0000-01-01",
    "Q1 2023",
]


def _random_record(rng: random.Random, allow_null_required: bool) -> dict:
    values = {
        name: rng.choice(choices) for name, choices in {**LABELS, **NUMBERS}.items()
    }
    day_offset = rng.choice([0, 29, 30, 365, rng.randrange(520)])
    values["campaign_date"] = date(2022, 11, 20) + timedelta(days=day_offset)
    return {
        name: (
            None
            if rng.random() < 0.04
            and (allow_null_required or name not in REQUIRED_COLUMNS)
            else values[name]
        )
        for name in CAMPAIGN_COLUMNS[1:]
    }


def _random_raw_record(rng: random.Random) -> dict:
    record = {
        name: None if value is None else str(value)
        for name, value in _random_record(rng, True).items()
    }
    if record["acquisition_cost"]:
        record["acquisition_cost"] = f"${float(record['acquisition_cost']):,.2f}"
    record |= {
        name: rng.choice(EDGE_CASE_TEXT) for name in NUMBERS if rng.random() < 0.1
    }
    if rng.random() < 0.2:
        record["campaign_date"] = rng.choice(EDGE_CASE_DATES)
    campaign_id = rng.choice(
        [0, 0, None, rng.randrange(380, 420), *rng.sample(range(10**10), 2)]
    )
    return {"campaign_id": campaign_id, **record}


def _random_csv_body(rng: random.Random) -> str:
    lines = [csv_line(_random_raw_record(rng)) for _ in range(rng.randrange(80))]
    lines += ["", "  ", "1,2,3", CSV_HEADER, "," * 15, "," * 16, *lines[:3]]
    rng.shuffle(lines)
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join([CSV_HEADER, *lines])
        + rng.choice(["", line_ending])
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, extreme values, duplicates, near-identical labels and key skew."""
    rng = random.Random(seed)

    def random_hours() -> float:
        return rng.choice(
            [0, 720, 720.001, 1440, rng.randrange(3000), rng.randrange(3000)]
        )

    def random_key() -> int | None:
        return rng.choice([1, 1, None, *rng.choices(range(2, 60), k=3)])

    def random_channel() -> str | None:
        return rng.choice([*LABELS["channel_used"], None])

    csv_bodies = [_random_csv_body(rng) for _ in range(6)] + ["", CSV_HEADER, "\ufeff"]
    archives = [
        make_zip_archive(
            {
                "a.csv": _random_csv_body(rng),
                "more/b.csv": _random_csv_body(rng),
                "notes.txt": "x",
            }
        )
        for _ in range(3)
    ]
    updates = [
        update(
            i,
            random_hours(),
            rng.choice([random_key(), random_key(), 1000 + i % 9]),
            rng.choice([0, 1, 1.001]),
            **_random_record(rng, True),
        )
        for i in range(300)
    ]
    touchpoints = [
        make_touch(
            i,
            random_hours(),
            random_key(),
            random_channel(),
            rng.choice([random_key(), 9999]),
            rng.choice(["click", "click", "Click", None]),
        )
        for i in range(500)
    ]
    conversions = [
        make_conversion(
            i, random_hours(), random_key(), rng.choice(["100", "0", "-5.55", None])
        )
        for i in range(70)
    ]
    return {
        "campaigns": [
            {"campaign_id": i, **_random_record(rng, False)} for i in range(-5, 400)
        ],
        "campaign_staging": _with_duplicates(
            rng, [_random_raw_record(rng) for _ in range(300)]
        ),
        "csv_files": [
            {"file_id": file_id, "file_name": "../same.csv", "body": body}
            for file_id, body in enumerate(csv_bodies + csv_bodies[:1], -1)
        ],
        "zip_files": [
            {"file_id": file_id, "file_name": "same.zip", "content": content}
            for file_id, content in enumerate(
                [*archives, archives[0], archives[1][:-30], make_zip_archive({}), b""]
            )
        ],
        "campaign_updates": _with_duplicates(rng, updates),
        "companies": [
            {"company_id": 7 * i, "company_name": name}
            for i, name in enumerate(["Acme", "Acme", None, None, "", "", "Unused"])
        ],
        "touchpoints": _with_duplicates(rng, touchpoints),
        "conversions": _with_duplicates(rng, conversions),
    }
