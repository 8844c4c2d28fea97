"""Test data builders. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.operators.rules import prepare_valid_trips
from farehouse.schemas import BIGINT, DATE, DOUBLE, DROPOFF, INT, PICKUP, TEXT

NAN, INF = math.nan, math.inf
ZONE_SNAPSHOT_SCHEMA = schemas.schema(
    entry_id=BIGINT, edition_date=DATE, locationid=BIGINT, borough=TEXT, zone=TEXT
)


def make_trip(
    at: str | datetime = "2023-01-10 08:00:00", seconds: float = 600, **overrides
) -> dict:
    """Build a valid raw trip whose file month matches its pickup month, then apply overrides."""
    pickup = datetime.fromisoformat(at) if isinstance(at, str) else at
    defaults = dict.fromkeys(schemas.CHARGE_COLUMNS, 0.0) | {
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: pickup + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "_anio": pickup.year,
        "_mes": pickup.month,
    }
    return defaults | overrides


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_raw_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.RAW
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_valid_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return prepare_valid_trips(make_raw_df(spark, rows))


def write_parquet(
    path: Path, rows: list[dict], schema: StructType = schemas.RAW
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


# Cover midnights, month ends, both New York DST transitions and the period boundaries.
_BASE_PICKUP_TIMES = (
    "2022-12-31 23:30:00",
    "2023-01-31 23:20:00",
    "2023-03-12 01:45:00",
    "2023-03-12 09:15:00",
    "2023-11-05 00:50:00",
    "2023-12-31 23:15:00",
    "2024-02-29 23:30:00",
    "2024-11-16 11:00:00",
    "2024-12-30 23:40:00",
    "2024-12-31 23:00:00",
)
_EDGE_CASE_VALUES = {
    "vendorid": [None, 0, 6, -1],
    PICKUP: [None, datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(2031, 5, 1)],
    DROPOFF: [None, datetime(2002, 1, 1)],
    "passenger_count": [None, NAN, 0.0, 0.999, 8.0, 8.4],
    "trip_distance": [None, NAN, INF, 0.0, -1.0, 0.099, 0.1, 200.0, 200.004, 1.005],
    "ratecodeid": [None, NAN, 99.0, 2.5, 3.5, 6.5, -0.5],
    "store_and_fwd_flag": [None, "", " N", "n"],
    "pulocationid": [None, 0, -7, 2**40],
    "dolocationid": [None, 999, 2**40 + 1],
    "payment_type": [None, 0, 9],
    "fare_amount": [None, NAN, 0.999, 1.0, 1000.0, 1000.01, 10.005, 480.0],
    "extra": [None, NAN, -0.0, -2.675, 1e-9],
    "tip_amount": [None, NAN, -1.0, 0.004, 0.005, 1.005, 999999.994],
    "total_amount": [None, NAN, -INF, 0.0, 0.004, 1.0049999999999997],
    "airport_fee": [None, NAN],
}
_EDGE_CASE_ZONE_NAMES = [
    None,
    "",
    " padded ",
    'a "b", c',
    "back\\",
    "two\nlines",
    "cr\rlf\r\n",
    '"',
    "#ñ",
]
_PASSENGER_CSV_LINES = [
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    None,
    "",
    '901,1,1,"Quill, Ada ""Pen""",female, 30.5 ,0,0,007,.5,"",K',
    '"902",0,"2",""""," male ",1e2,+1,2147483648,back\\,5.,"\\",',
    '903,2,x,"' + 'long, ""name"" ' * 3000 + '",male,NaN,1.0,-0,#1,-7.25,é,"Z"',
    '904,0,3,stray"quote,male,1,0,0,1,1,,K',
    '905,0,3,"early"close,male,1,0,0,1,1,,K',
    '906,0,3,"never closed,male,1,0,0,1,1,,K',
    "907,0,3,Short,male,1,0,0,1,1,",
    "908,0,3,Long,male,1,0,0,1,1,,K,",
    "9223372036854775808,0,3,Big,male,1,0,0,1,1,,K",
    " 909 ,,,,,,,,,,,",
]


def generate_overlapping_trips(count: int, seed: int) -> list[dict]:
    """Generate well-formed trips clustered by route and time, so many tie, overlap or are adjacent."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        pickup = datetime.fromisoformat(rng.choice(_BASE_PICKUP_TIMES)) + timedelta(
            seconds=60 * rng.randrange(90),
            microseconds=rng.choice([0, 0, 0, 0, 1, 250000]),
        )
        fare = rng.choice([7.5, 8.0, 8.0, 9.25, 11.0])
        tip = rng.choice([0.0, 0.0, 2.0])
        row = make_trip(
            pickup,
            rng.choice([60, 100, 100.3, 300, 600, 601.5, 1200, 3600, 18000]),
            vendorid=rng.choice([1, 2, 2]),
            passenger_count=rng.choice(
                [1.0, 1.0, 2.0, 3.0, 4.0, 1.5, 2.5, 1.3, 2.7, 2.71]
            ),
            trip_distance=rng.choice([1.0, 1.0, 2.5]),
            pulocationid=rng.choice([1, 1, 1, 2, rng.randrange(3, 12)]),
            dolocationid=rng.choice([1, 2, 2, rng.randrange(3, 14)]),
            payment_type=rng.choice([1, 2]),
            fare_amount=fare,
            tip_amount=tip,
            total_amount=fare + tip,
        )
        rows.append(row)
    return rows


def generate_dirty_trips(count: int = 1500, seed: int = 1) -> list[dict]:
    """Generate overlapping trips with data quality issues; a third are duplicates of one record."""
    rng = random.Random(seed)
    rows = generate_overlapping_trips(count, seed)
    for column, values in _EDGE_CASE_VALUES.items():
        rows += [rng.choice(rows[:count]) | {column: value} for value in values * 2]
    for row in rng.sample(rows[:count], count // 20):
        factors = rng.choices([-1, -1, -0.5, -2, 3], k=2)
        rows += [
            row | {"total_amount": row["total_amount"] * factor} for factor in factors
        ]
    rows += [row | {"_anio": 2024, "_mes": 11} for row in rng.sample(rows, count // 30)]
    rows += [
        make_trip(seconds=seconds) for seconds in (-60, 0, 59.999999, 18000.000001)
    ]
    rows += [
        make_trip("2024-12-31 00:00:00", passenger_count=None),
        make_trip("2023-06-01 10:00:00"),
        make_trip("2023-06-01 16:00:00", tip_amount=999999.995),
        make_trip("2023-06-01 22:00:00.000001", total_amount=INF),
        make_trip("2023-07-04 23:50:00"),
        make_trip("2023-07-07 10:00:00", vendorid=2**31),
        make_trip("2023-09-04 10:00:00", ratecodeid=1e300, extra=-1e6),
        make_trip("2023-10-04 10:00:00", total_amount=1e6, passenger_count=0.0),
    ]
    rows += [make_trip("2023-03-12 02:30:00", 2400)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def generate_redeliveries(raw_rows: list[dict]) -> list[dict]:
    """Generate deliveries for months that are edited, redelivered twice, corrected or new."""

    def add_delivered_at(timestamp: str, rows: list[dict]) -> list[dict]:
        return [
            row | {"delivered_at": datetime.fromisoformat(timestamp)} for row in rows
        ]

    def get_file_rows(year: int, month: int) -> list[dict]:
        return [row for row in raw_rows if (row["_anio"], row["_mes"]) == (year, month)]

    march = get_file_rows(2023, 3)
    edited_march = (
        march[40:] + [row | {"tip_amount": 7.0} for row in march[:25]] + march[50:60]
    )
    filtered_december = [
        row for row in get_file_rows(2024, 12) if row[PICKUP] != datetime(2024, 12, 31)
    ]
    late_trip = make_trip(
        "2024-02-03 10:00:00", total_amount=2e6, pulocationid=77, _anio=2025, _mes=1
    )
    return (
        add_delivered_at("2025-02-01 00:00:00.000001", edited_march)
        + add_delivered_at("2025-02-01 00:00:00", march[:5])
        + add_delivered_at("2025-02-01 00:00:00", filtered_december)
        + add_delivered_at("2025-03-09 02:30:00", [make_trip("2023-06-20 10:00:00")])
        + add_delivered_at(
            "2025-01-05 08:00:00",
            [late_trip, make_trip("2025-01-02 09:00:00", dolocationid=78)],
        )
    )


def _build_feeds(rows: list[dict]) -> dict[str, tuple[list[dict], StructType]]:
    types_a = {"file_year": INT, "file_month": INT} | schemas.get_column_types(
        schemas.TRIP
    )
    types_b = types_a | {
        "payment_type": INT,
        "passenger_count": BIGINT,
        "ratecodeid": BIGINT,
    }
    types_c = {
        name: types_a[name] for name in reversed(types_a) if name != "airport_fee"
    }
    types_c |= {PICKUP: TEXT, DROPOFF: TEXT, "vendorid": INT, "ratecodeid": BIGINT}
    types_c["access_fee"] = DOUBLE
    formats = ["{}", "{}", " {}  ", "{:%Y-%m-%dT%H:%M:%S.5}"]
    formats += ["{:%Y-%m-%d}", "{}Z", "{}\n", "", "junk"]
    formats += [
        "2024-02-30 10:00:00",
        "2024-02-03 24:00:00",
        "2024-02-03 10:00:00.1234567",
    ]
    feeds = {"feed_a": [], "feed_b": [], "feed_c": []}
    for index, row in enumerate(rows):
        row = row | {"file_year": row["_anio"], "file_month": row["_mes"]}
        if (row["_anio"], row["_mes"]) < (2023, 11):
            feeds["feed_a"].append(row)
        elif (row["_anio"], row["_mes"]) < (2024, 7):
            feeds["feed_b"].append(
                row | {"passenger_count": index % 4, "ratecodeid": 1}
            )
        else:
            pickup = row[PICKUP] and formats[index % len(formats)].format(row[PICKUP])
            timestamps = {PICKUP: pickup, DROPOFF: str(row[DROPOFF])}
            feeds["feed_c"].append(
                row | timestamps | {"ratecodeid": 2, "access_fee": row["extra"]}
            )
    feeds["feed_c"].append(feeds["feed_c"][0] | {"file_year": 2023, "file_month": 3})
    feed_schemas = (
        schemas.schema(**column_types) for column_types in (types_a, types_b, types_c)
    )
    return {
        name: (feeds[name], schema)
        for name, schema in zip(feeds, feed_schemas, strict=True)
    }


def _build_passenger_csv_lines() -> list[str | None]:
    rng = random.Random(2)
    lines = list(_PASSENGER_CSV_LINES) * 2
    for passenger_id in range(300):
        pclass = rng.randint(1, 3)
        age = rng.choice(["", rng.randint(1, 80)])
        survived = int(rng.random() < 0.8 / pclass)
        fare = round(rng.uniform(5, 300) / pclass, 4)
        sibsp_parch = f"{rng.randrange(3)},{rng.randrange(3)}"
        lines.append(
            f'{passenger_id},{survived},{pclass},"Doe, J",male,{age},{sibsp_parch},1,{fare},,K'
        )
    return lines


def generate_zone_snapshots() -> list[tuple]:
    """Generate zone snapshots with added, removed, renamed and duplicate locations."""
    rng = random.Random(3)
    days = [date(2023, 2, 1), date(2023, 3, 12), date(2023, 3, 13), date(2024, 1, 1)]
    days += [date(2024, 3, 1), date(2024, 12, 31), date(2025, 1, 1)]
    names = [("North", "Docks")] * 5 + [
        ("north", "Docks"),
        (None, ""),
        (None, None),
        (None, None),
    ]
    entries = [
        (day, location_id)
        for day in days
        for location_id in rng.choices([1, 2, 3, 4, 5, 500], k=10)
    ]
    rng.shuffle(entries)
    return [
        (3 * index, *entry, *rng.choice(names)) for index, entry in enumerate(entries)
    ]


def write_edge_case_tables(data_dir: Path, empty: bool = False) -> str:
    """Write each edge-case table as three Parquet files, with no rows if `empty` is set."""

    def make_table(schema: StructType, rows) -> tuple[list[dict], StructType]:
        return [dict(zip(schema.names, row, strict=True)) for row in rows], schema

    raw_rows = generate_dirty_trips()
    boroughs = ["North", "north", "North ", None, "Desconocido", ""]
    run_at = datetime(2025, 3, 1)
    tables = _build_feeds(raw_rows) | {
        "raw_trips": (raw_rows, schemas.RAW),
        "resent_trips": (generate_redeliveries(raw_rows), schemas.DELIVERY),
        "zone_lookup": make_table(
            schemas.ZONE_LOOKUP,
            [
                (n + 1, boroughs[n % 6], name, "Core")
                for n, name in enumerate(_EDGE_CASE_ZONE_NAMES)
            ]
            + [(500, "Unused", "Unused", "Outer")],
        ),
        "zone_editions": make_table(ZONE_SNAPSHOT_SCHEMA, generate_zone_snapshots()),
        "stored_locations": make_table(
            schemas.DIM_LOCATION,
            [
                (1, "North", "Kept"),
                (2, None, None),
                (4, "Kept", 'a "b", c'),
                (600, "", None),
            ],
        ),
        "stored_dates": make_table(
            schemas.schema(fecha_id=BIGINT, fecha=DATE),
            [(40, date(2023, 1, 1)), (7, date(2023, 3, 12)), (8, date(2020, 1, 1))],
        ),
        "load_log": make_table(
            schemas.LOAD_LOG,
            [
                (3, run_at, 2023, 6, 0, "ERROR: " + "x" * 5000),
                (9, run_at, 2023, 6, 3, "OK"),
                (12, run_at - timedelta(days=1), 2023, 6, 99, "OK"),
                (4, run_at, 2023, 7, 2, "ok"),
                (5, run_at, 2023, 8, 0, "OK"),
                (6, run_at, 2023, 9, 5, "OK"),
            ],
        ),
        "file_columns": make_table(
            schemas.schema(
                file_year=INT,
                file_month=INT,
                ordinal=INT,
                column_name=TEXT,
                column_type=TEXT,
            ),
            [
                (2024, 1, 2, "trip_distance", "string"),
                (2024, 1, 1, "\tTrip Distance \n", "double"),
                (2024, 1, 3, "Two  Spaces", "int"),
                (2023, 12, 1, "VendorID", "bigint"),
                (2023, 12, 2, "TRIP_DISTANCE", "double"),
                (2023, 12, 3, "AÑO", "int"),
                (2024, 2, 1, "año ", "INT"),
            ],
        ),
        "passenger_csv": make_table(
            schemas.schema(line_id=BIGINT, line_text=TEXT),
            enumerate(_build_passenger_csv_lines()),
        ),
    }
    for name, (rows, schema) in tables.items():
        for part in range(3):
            path = data_dir / f"{name}.parquet" / f"{part}.parquet"
            write_parquet(path, [] if empty else rows[part::3], schema)
    return str(data_dir)
