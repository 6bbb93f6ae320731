"""Builders for test input tables.

All names, contact details and licence numbers are synthetic. Malformed timestamps, numbers and CSV
lines are intentional.
"""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline import schemas

Rows = Iterable[Mapping[str, object]]

# Daylight saving time starts in New York on the second day, which exposes any use of local time.
BASE_TIME = datetime(2024, 3, 9)
INVALID_TIMESTAMPS = (
    *(
        None,
        "",
        "n/a",
        "2024-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "2024-03-09T10:00:00",
    ),
    *(
        "2024-03-09 10:00:00.250",
        "2024-3-9 1:00:00",
        " 2024-03-09 10:00:00",
        "2024-03-09",
    ),
    *("2024-03-09 10:00:00\n", "2024-03-09 10:00:61", "09/03/2024 10:00"),
)
EDGE_CASE_AMOUNTS = (None, nan, inf, -inf, 0.0, -25.5, 1.005, 2.675, 0.004, 98_000.0)
EDGE_CASE_TEXT = (
    None,
    "",
    " padded ",
    'say "hi", then go',
    "two\nlines",
    "back\\slash",
    "#1",
    "Ørla 🚗",
)
USER_IDS = (*(f"u{n}" for n in range(30)), "U1", "u1 ", "", "ü", "￮", "🚗", None)
VEHICLE_IDS = (*(f"v{n}" for n in range(14)), "V1", " v1", "", None)
LOCATION_NUMBERS = (*range(1, 15), 100, 0, -1, 2**31 - 1, None)


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from ``rows`` using :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.TABLES:
        table = make_arrow_table(table_name, tables.get(table_name, ()))
        pq.write_table(table, folder / f"{table_name}.parquet", row_group_size=200)
    return str(folder)


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files under ``folder`` from a mapping of relative paths to lines."""
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def timestamp_at(hours: float) -> str:
    """Return the timestamp ``hours`` after ``BASE_TIME`` in the source data's string format."""
    return f"{BASE_TIME + timedelta(hours=hours):%Y-%m-%d %H:%M:%S}"


def make_rental(
    rental_id: str | None, start: float = 0, end: float = 1, **overrides: object
) -> dict:
    """Build a default rental from hour ``start`` to hour ``end``, applying column ``overrides``."""
    values = (rental_id, "u1", "v1", timestamp_at(start), timestamp_at(end), 1, 2, 10.0)
    return dict(zip(schemas.RENTALS.names, values, strict=True)) | overrides


def update(
    update_id: int, day_offset: int, change_type: str | None, row: Mapping[str, object]
) -> dict:
    """Build a rental change event received ``day_offset`` days after 1 December 2024."""
    received_at = datetime(2024, 12, 1, tzinfo=timezone.utc) + timedelta(
        days=day_offset
    )
    return {
        "update_id": update_id,
        "received_at": received_at,
        "change_type": change_type,
        **row,
    }


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with dirty data, many ties, and hot keys in a third of the rows."""
    rng = random.Random(seed)
    rentals = [_random_rental(rng) for _ in range(500)]
    rentals += [make_rental("copied", 30, 34, user_id="u2", vehicle_id="v2")] * 90
    rentals += rng.sample(rentals, 30)
    rng.shuffle(rentals)
    change_types = ("new", "amend", "amend", "cancel", "CANCEL", " cancel", None)
    vehicles = [
        _random_vehicle(rng, vehicle_id)
        for vehicle_id in (*VEHICLE_IDS[1:], "spare", *["v3"] * 8)
    ]
    vehicle_updates = [
        _random_vehicle(rng, _skewed_choice(rng, "v1", VEHICLE_IDS)) for _ in range(120)
    ]
    return {
        "rental_transactions": rentals,
        "users": [
            _random_user(rng, user_id)
            for user_id in (*USER_IDS[1:], "idle", *["u3"] * 15)
        ],
        "vehicles": vehicles,
        "locations": _random_locations(rng),
        "rental_updates": [
            update(
                update_id,
                rng.randint(-3, 1),
                rng.choice(change_types),
                _random_rental(rng),
            )
            for update_id in rng.sample(range(1000), 120)
        ],
        "vehicle_updates": vehicle_updates + vehicles[:5],
        "landing_lines": [
            {"file_path": path, "line_no": line_no, "line_text": line}
            for path, lines in make_landing_files().items()
            for line_no, line in enumerate(lines, 1)
        ],
    }


def make_landing_files() -> dict[str, list[str]]:
    """Return sample landing files as a mapping of relative paths to lines."""
    header = ",".join(schemas.RENTALS.names)
    common_fields = "u1,v1,2024-03-09 10:00:00,2024-03-09"
    lines = [
        *(
            f"r1,{common_fields},007,+2,45.5",
            f"r1,{common_fields},007,+2,45.5",
            "",
            "   ",
            ",,,,,,,",
        ),
        *(
            f" r2 ,{common_fields},7.0,99999999999,$5",
            f'"r,3",{common_fields},-1,3,"1,200.50"',
            "r4,u1",
        ),
        *(
            f'#r5,{common_fields},1,2,45f,"keys, late"',
            f'"",{common_fields},"1",2,"1e2"',
            f"r\\6,{common_fields},1,2,.5",
        ),
    ]
    return {
        "rental_transactions.csv": [header, *lines],
        "a/Zürich sent again/rental_transactions.csv": [header.upper(), *lines[:6]],
        "a/50% + [new]/day=1/rental_transactions.csv": [header, *lines[3:]],
        "b/rental_transactions.csv": [header],
        "b/rental_transactions.CSV": [header, *lines],
        "b/old_rental_transactions.csv": [header, *lines],
        "b/users.csv": [
            ",".join(schemas.USERS.names),
            'u1,Ørla,"A, Jr.",,0123,9,2030-01-31,,1',
        ],
        "b/users.csv.bak": ["user_id", "u1"],
        "c/locations.csv": [
            "id,name,when,mixed,empty",
            "1,A,2024-02-30,5",
            "2,B,,2024-01-01",
        ],
        "c/_index.csv": ["file", "b/users.csv"],
        "c/.hidden/notes.csv": ["", "a line after a blank header"],
    }


def _skewed_choice(
    rng: random.Random,
    hot_value: object,
    other_values: tuple,
    hot_probability: float = 1 / 3,
) -> object:
    return hot_value if rng.random() < hot_probability else rng.choice(other_values)


def _random_rental(rng: random.Random) -> dict:
    start = rng.choice((0, 0, 0, 700, -1700, -8784, 6400)) + rng.randrange(400) / 2
    start = _skewed_choice(rng, start, (-475_000.25,), 0.99)
    duration = rng.choice(
        (-2, 0, 0.5, 1, 1, 2, 3, 7.25, 24, 24.5, 50, rng.randrange(1, 2000) / 9)
    )
    return make_rental(
        _skewed_choice(
            rng, f"r{rng.randrange(700)}", ("hot", "hot", "hot", None, ""), 0.6
        ),
        user_id=_skewed_choice(rng, "u1", USER_IDS),
        vehicle_id=_skewed_choice(rng, "v1", VEHICLE_IDS),
        rental_start_time=_skewed_choice(
            rng, timestamp_at(start), INVALID_TIMESTAMPS, 0.9
        ),
        rental_end_time=_skewed_choice(
            rng, timestamp_at(start + duration), INVALID_TIMESTAMPS, 0.9
        ),
        pickup_location=_skewed_choice(rng, 1, LOCATION_NUMBERS),
        dropoff_location=_skewed_choice(rng, 2, LOCATION_NUMBERS),
        total_amount=_skewed_choice(
            rng, rng.choice((10.0, 20.1, 30.1, 40.2)), EDGE_CASE_AMOUNTS, 0.85
        ),
    )


def _random_user(rng: random.Random, user_id: str | None) -> dict:
    n = rng.randrange(40)
    emails = (f"p{n}@x.test", f" P{n}@X.TEST", "é@x.test", "É@x.test", "n/a", None)
    phones = (f"+999 {n}", f"(999)-{n}", "000-000", "n/a", None)
    values = (
        *(user_id, rng.choice(EDGE_CASE_TEXT), rng.choice(EDGE_CASE_TEXT)),
        *(
            rng.choice(emails),
            rng.choice(phones),
            rng.choice((f"dl{n}", f"DL{n} ", " ", None)),
        ),
        rng.choice((date(2024, 3, 12), date(2030, 1, 1), None)),
        rng.choice((date(2023, 3, 31), date(2024, 3, 20), date(2024, 4, 1), None)),
        rng.choice((0, 1, None)),
    )
    return dict(zip(schemas.USERS.names, values, strict=True))


def _random_vehicle(rng: random.Random, vehicle_id: str | None) -> dict:
    expiration_dates = ("2024-03-11", "2031-01-01", "11/03/2024", "2024-3-1", None)
    return {
        "vehicle_id": vehicle_id,
        "active": rng.choice((0, 0, 1, 1, 2, None)),
        "registration_name": rng.choice(EDGE_CASE_TEXT),
        "expiration_date": rng.choice(expiration_dates),
        "vehicle_year": rng.choice((2019, 22, None)),
        "last_update_timestamp": _skewed_choice(
            rng, timestamp_at(rng.randrange(30) * 5), INVALID_TIMESTAMPS, 0.85
        ),
        "brand": rng.choice(("Acme", "Bolt", "ACME", None)),
        "vehicle_type": rng.choice(("van", "suv", "SUV", "van ", "", None)),
    }


def _random_locations(rng: random.Random) -> list[dict]:
    ids = (
        *map(str, range(1, 13)),
        "100",
        "007",
        " 13",
        "+14",
        "abc",
        "",
        None,
        *["3"] * 8,
    )
    coordinates = [
        *[(48.0, 11.0)] * 3,
        *((48.05, 11.0), (48.0, 11.2), (10.0, 179.99), (10.0, -179.99), (89.99, 0.0)),
        *(
            (89.99, 170.0),
            (-48.0, -169.0),
            (459.5, 11.0),
            (nan, 11.0),
            (None, 5.0),
            (0.0, inf),
        ),
    ]
    coordinates += [
        (48 + rng.random() / 4, 11 + rng.random() / 4) for _ in ids[len(coordinates) :]
    ]
    rng.shuffle(coordinates)
    return [
        {
            "location_id": location_id,
            "location_name": _skewed_choice(
                rng, f"Desk {location_id}", EDGE_CASE_TEXT, 0.6
            ),
            "city": rng.choice(("Alton", "alton", "Brill ", None)),
            "state": rng.choice(("AA", "aa", "B B ", "007", "a/b=c", "", None)),
            "latitude": latitude,
            "longitude": longitude,
        }
        for location_id, (latitude, longitude) in zip(ids, coordinates, strict=True)
    ]


# Files that a default CSV reader or file stream would only partly read, and their expected rows.
EDGE_CASE_CSV_FILES = {
    "_late/rental_transactions.csv": ["header", "r1,,,,,,,1"],
    "a/.x/rental_transactions.csv": ["header", "r2,,,,,,,2"],
    "blank/rental_transactions.csv": ["", "r3,,,,,,,3", "  ", "r4,,,,,,,4"],
    "tab/rental_transactions.csv": ["header", "\t", "header"],
}
EDGE_CASE_CSV_ROWS = [
    ("_late/rental_transactions.csv", "r1", 1.0),
    ("a/.x/rental_transactions.csv", "r2", 2.0),
    ("blank/rental_transactions.csv", "r3", 3.0),
    ("blank/rental_transactions.csv", "r4", 4.0),
    ("tab/rental_transactions.csv", "\t", None),
    ("tab/rental_transactions.csv", "header", None),
]
