"""Small synthetic input tables that cover edge cases.

Alongside ordinary trips, they contain values on the outlier bounds, timestamps that don't exist in
the test session's time zone, groups without a unique model fit and deliberately malformed CSV lines.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from farelens.sources.tables import LEGACY_COLUMN_ALIASES

DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30)

_EDGE_CASE_VALUES = {
    "pickup_datetime": [
        None,
        DST_GAP_TIMESTAMP,
        datetime(2071, 1, 1),
        datetime(2003, 1, 31, 23, 59),
    ],
    "passenger_count": [None, 0, 10, 100, 204, -1],
    "trip_distance": [None, math.nan, 0.0, 100.0, -3.5, 4000.0],
    "fare_amount": [None, math.nan, -12.0],
    "tip_amount": [None, math.nan, -1.0, 300.0],
    "total_amount": [None, math.nan, 0.0, 500.0, -20.0],
    "payment_type": [None, 3, 4, 7],
    "pickup_zone_id": [None, 2**40],
    "dropoff_zone_id": [None],
    "store_and_fwd_flag": [None, "", " ", "n", 'a,"b"\nc', "\U0001f695", "Ｙ"],
}


def trips(count: int, seed: int, **overrides: object) -> list[dict]:
    """Generate realistic trips in which about one value in thirty is an edge case."""
    rng = random.Random(seed)
    rows = []
    for row_number in range(1, count + 1):
        distance = round(rng.lognormvariate(0.6, 0.8), 2)
        fare = round(5 + 5 * distance) / 2
        paid_by_card = rng.random() < min(0.35 + distance / 12, 0.9)
        tip = round(fare * rng.choice([0, 0.1, 0.2, 0.25]), 2) if paid_by_card else 0.0
        pickup = datetime(2019, 1, 1) + timedelta(seconds=rng.randrange(120 * 86400))
        row = {
            "record_id": seed * 10_000 + row_number,
            "id": rng.randrange(count) if row_number % 12 else None,
            "pickup_datetime": pickup,
            "dropoff_datetime": pickup + timedelta(minutes=9),
            "received_at": pickup + timedelta(hours=rng.choice([1, 1, 1, 24, 25, 500])),
            "passenger_count": rng.choice([1, 1, 1, 2, 3, 5]),
            "trip_distance": distance,
            "store_and_fwd_flag": "N",
            "pickup_zone_id": rng.choice([1, 1, 1, 2, 3]),
            "dropoff_zone_id": rng.randrange(1, 30),
            "payment_type": 1 if paid_by_card else 2,
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": round(fare + tip + 0.8, 2),
        }
        edge_cases = {
            name: rng.choice(v)
            for name, v in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.03
        }
        rows.append(row | edge_cases | overrides)
    return rows


def _with_payment_codes(rows: list[dict], card_code: str, cash_code: str) -> list[dict]:
    payment_codes = {
        1: card_code,
        2: cash_code,
        3: card_code.lower(),
        4: f"{card_code} ",
        7: "",
        None: None,
    }
    return [row | {"payment_type": payment_codes[row["payment_type"]]} for row in rows]


def _make_separable(rows: list[dict], column: str, threshold: float) -> list[dict]:
    return [
        row | {"payment_type": 1 if (row[column] or 0) > threshold else 2}
        for row in rows
    ]


def _make_rides() -> list[dict]:
    rng = random.Random(5)
    licences = ["HV0003"] * 6 + ["HV0002", "HV0004", "HV0005"]
    licences += ["hv0003", "HV0003 ", "Uber", "", None]
    bases = [
        "B1",
        "B2",
        "",
        None,
        " b1 ",
        'Dépôt "Nord", 2',
        "two\nlines",
        "\\N",
        "x" * 5000,
    ]
    return [
        row
        | {
            "hvfhs_license_num": rng.choice(licences),
            "dispatching_base_num": rng.choice(bases),
            "sr_flag": rng.choice([None, None, None, 1, 1, 0, 2]),
        }
        for row in trips(2500, 5)
    ]


def raw_files() -> dict[str, list[str]]:
    """Return the lines of the raw CSV test files, keyed by file name."""
    header = "Vendor,Tip_Amt,Trip_Distance,Passenger_Count,Payment_Type"
    valid_lines = [
        f"V,{0.3 * i + i % 3:.2f},{i}.5,{1 + i % 4},CREDIT" for i in range(12)
    ]
    return {
        "yellow_2009_train_1.csv": [
            header,
            *valid_lines,
            valid_lines[0],
            '"Blue ""Cab"", Ltd", 1.5 ,"2.0",1.0,"CREDIT"',
            "V,NaN,1e3,1.5,CREDIT ",
            'V,"1,5",2..0,３,""',
            "V,-0.5,+1,99999999999,1",
            "",
            "   ",
            header,
            "V,1,2,3",
            "V,1,2,3,CREDIT,",
            'V,1,2,3,"CREDIT',
            'V"x,1,2,3,CREDIT',
            'V,1,2,3,"CREDIT"' * 3000,
            ",".join(['"a""b"'] * 20_000),
        ],
        "yellow_2009_score_2.csv": [
            '"ID", passenger_count ,"Trip_Distance",When',
            "1,1,2.5,2019-01-31 23:59:59",
            "1,2,NaN,",
            ",3,4,2019-03-10 02:30:00",
            "9007199254740993.0,1,-1, 2019-01-01 00:00:00",
        ],
        "yellow_2018_score_3.csv": ["id,payment_type", "1,1.0", "2, 2 ", "3,CRD"],
        "yellow_2011_train_4.csv": ["trip_distance,passenger_count"],
        "green_2015_train_5.csv": [
            "payment_type,trip_distance,passenger_count",
            "2,1,1",
            ",,",
        ],
    }


def to_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Convert raw files to rows of the ``csv_lines`` table."""
    rows = []
    for name, lines in files.items():
        fleet, vintage, role, _ = name.split("_")
        metadata = {
            "file_name": name,
            "fleet": fleet,
            "vintage": int(vintage),
            "file_role": role,
        }
        rows += [
            metadata | {"line_no": n, "line_text": text}
            for n, text in enumerate(lines, 1)
        ]
    return rows


def tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    trips_2009 = _with_payment_codes(trips(150, 6, vintage=2009), "CREDIT", "CASH")
    headerless_rows = to_line_rows(
        {"green_2017_score_6.csv": ["id,trip_distance", "1,2", ""]}
    )[1:]
    scoring_rows = [
        row for y in (2009, 2011, 2018, 2020, 2021) for row in trips(25, y, vintage=y)
    ]
    return {
        "yellow_trips": [
            *trips(900, 1),
            *trips(40, 2, pickup_zone_id=8, passenger_count=1, payment_type=1),
            *_make_separable(trips(40, 3, pickup_zone_id=9), "total_amount", 9),
        ],
        "green_trips": _make_separable(
            trips(300, 4, passenger_count=2), "total_amount", 9
        ),
        "for_hire_rides": _make_rides(),
        "yellow_train_2009": [
            row | {old: row.get(new) for old, new in LEGACY_COLUMN_ALIASES.items()}
            for row in trips_2009 * 2
        ],
        "yellow_train_2011": _with_payment_codes(
            trips(60, 7, vintage=2011, trip_distance=0.1), "CRD", "CSH"
        ),
        "yellow_train_recent": [
            *trips(200, 8, vintage=2018),
            *trips(2, 9, vintage=2020, payment_type=1, trip_distance=250.0),
        ],
        "green_train": [
            *trips(300, 10, vintage=2015),
            *_make_separable(trips(60, 11, vintage=2017), "trip_distance", 2),
            *trips(40, 12, vintage=2019, payment_type=2),
            *trips(60, 13, vintage=2020, passenger_count=1),
        ],
        "yellow_scoring": [
            *_with_payment_codes(scoring_rows[:50], "CREDIT", "1"),
            *_with_payment_codes(scoring_rows[40:], "1.0", " 2"),
        ],
        "green_scoring": [
            row for y in (2015, 2015, 2017, 2021) for row in trips(30, y, vintage=y)
        ],
        "csv_lines": to_line_rows(raw_files()) + headerless_rows,
    }
