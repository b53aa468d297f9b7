"""Small tables full of odd rows. Every value is made up for the tests, and many are corrupted on purpose."""

import random
from datetime import datetime, timedelta

from fleetlens import schema
from tests.support import HEADER, TABLE_SCHEMAS, csv_line, make_vehicle, write_parquet

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
INT_MAX = 2**31 - 1
HOT_VEHICLE_ID = 7

# Years at, just below and above the 500-row minimum, with a gap between years and a similarly sized null-year group.
ROWS_PER_YEAR = {
    2012: 510,
    2017: 499,
    2018: 500,
    2019: 520,
    2021: 503,
    2022: 640,
    None: 505,
    1890: 3,
    INT_MAX: 2,
}

USUAL = {
    "vin_prefix": [f"0AB1CD2E{n:02}" for n in range(40)],
    "county": ["Alder", "Alder", "Birch", "Cedar", *(f"County {n}" for n in range(22))],
    "city": ["Ashford", "Ashfort", "Ashport", "Ashports", "Brook", "Crook", "Zürich"],
    "state": ["WA", "WA", "WA", "OR", "ID", None],
    "postal_code": [0, 12345, 99999],
    "make": ["ACME", "ACME", "FISKER", "QUORVANE", *(f"MAKE {n}" for n in range(12))],
    "model": [f"MODEL {n}" for n in range(13)],
    "ev_type": [schema.BATTERY, schema.PLUG_IN_HYBRID],
    "cafv_eligibility": [schema.ELIGIBLE, schema.NOT_ELIGIBLE, schema.NOT_RESEARCHED],
    "electric_range": [0, 0, 0, 0, 0, 21, 150, 233, 400],
    "base_msrp": [0, 9999, 10000, 30000, 30000, 30001, 65535, 65536, 90000, 90001],
    "legislative_district": [1, 9, 10, 49],
    "vehicle_location": [
        f"POINT ({x / 64} {y / 64})" for x in range(-9, 9) for y in range(-6, 6)
    ],
    "electric_utility": [
        "NORTH|SOUTH",
        "SOUTH||EAST",
        "WEST",
        "U" * 40,
        "U" * 41,
        "U" * 40 + "🔌",
    ],
    "census_tract": [57000000001, 57000000002, 57000000003],
}

EDGE_CASE_VALUES = {
    "vehicle_id": [0, -4, 2**63 - 1],
    "vin_prefix": [
        "",
        "0ab1cd2ef3",
        "0AB1CD2EF\n",
        "0AB1CD2EF3\n",
        "0AB1CD2EF🚗",
        "٠١٢٣٤٥٦٧٨٩",
    ],
    "county": [
        "",
        " Alder",
        "alder",
        "🌲",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        'a "b", c\\',
    ],
    "city": [
        "",
        " ",
        "A",
        "ASHFORD",
        " ashford ",
        "Ashford\t",
        "Zurich",
        "Z🌲rich",
        "Aschfort",
        "x" * 300,
    ],
    "state": ["", "wa", "WA\n", "W", "XX", "01"],
    "postal_code": [-1, 100000],
    "make": ["", "acme", "ØRN", "line\r\nbreak"],
    "model": ["", "#1", "a\rb", "a\0b"],
    "ev_type": ["", "BEV"],
    "cafv_eligibility": ["", "Not Eligible", "eligible"],
    "electric_range": [-1, 401, INT_MAX, -INT_MAX - 1],
    "base_msrp": [-5, 1, 1000001, INT_MAX],
    "legislative_district": [0, -3, 50, INT_MAX],
    "vehicle_location": [
        "",
        "POINT (",
        "POINT (180 -90)",
        "POINT (180.01 0)",
        "POINT (1 91)",
        "POINT (1. 2)",
        "POINT (1 2)\n",
        "point (1 2)",
        "POINT (-0.001 -0)",
        "POINT (1e1 2)",
        "POINT (" + "9" * 400 + " 1)",
        "\n(\n",
        "\r,\r",
    ],
    "electric_utility": [
        "",
        "|",
        " | ",
        "AB",
        " WEST |WEST",
        "west",
        "|".join(f"CO {n}" for n in range(90)),
    ],
    "census_tract": [-5700000001, 5700000001, 570000000001, 99999999999],
}


def generate_tables():
    """Generate deterministic rows for each table."""
    rng = random.Random(11)
    return {
        "registrations": _registrations(rng),
        "registry_updates": _generate_updates(rng),
        "extract_lines": _generate_extract_lines(rng),
        "census_tracts": _generate_tracts(),
        "check_rules": _generate_rules(),
    }


def write_tables(data_dir, tables):
    """Write every table to `data_dir` as Parquet; those missing from `tables` are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(data_dir)


def _generate_vehicle(rng, year):
    row = {name: rng.choice(values) for name, values in USUAL.items()}
    row |= {"model_year": year, "vehicle_id": rng.randrange(1, 9000)}
    for name, values in EDGE_CASE_VALUES.items():
        if rng.random() < 0.04:
            row[name] = rng.choice([None, None, *values])
    if row["make"] == "MAKE 0":
        row["base_msrp"] = None
    if row["make"] == "MAKE 1":
        row["electric_range"] = None
    return row


def _registrations(rng):
    rows = []
    for year, count in ROWS_PER_YEAR.items():
        distinct_rows = [
            _generate_vehicle(rng, year) for _ in range(count - count // 20)
        ]
        rows += distinct_rows + distinct_rows[: count // 20]
    rng.shuffle(rows)
    return rows


def _generate_updates(rng):
    # Timestamps cluster around month, week and hour boundaries, and in the America/Los_Angeles DST gap.
    base_times = [
        "2023-01-31T23:00",
        "2023-03-12T01:30",
        "2023-03-05T23:30",
        "2023-06-01T00:00",
        "2023-12-31T23:00",
    ]
    delays = [
        timedelta(hours=-1),
        timedelta(0),
        timedelta(hours=168),
        timedelta(hours=168, microseconds=1),
    ]
    rows = []
    for update_id in rng.sample(range(5000), 900):
        row = _generate_vehicle(rng, rng.choice([2017, 2017, 2019, 2022, None]))
        if rng.random() < 1 / 3:
            row = make_vehicle(
                vehicle_id=HOT_VEHICLE_ID, county=rng.choice(["Alder", "Alder", None])
            )
        elif row["vehicle_id"]:
            row["vehicle_id"] %= 400
        effective_at = datetime.fromisoformat(rng.choice(base_times)) + timedelta(
            minutes=5 * rng.randrange(40)
        )
        rows.append(
            row
            | {
                "update_id": update_id,
                "update_kind": rng.choice(
                    ["add", "change", "change", "remove", "Remove"]
                ),
                "effective_at": effective_at,
                "received_at": effective_at + rng.choice(delays),
            }
        )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_extract_lines(rng):
    column_names = list(schema.REGISTRY_COLUMNS)
    numbers = [
        "07",
        "+7",
        "-0",
        "10.0",
        "-0.5",
        " 12",
        "12 ",
        "1e3",
        "n/a",
        "$41,200",
        "٣",
        "7.",
        "0" * 30 + "7",
    ]
    numbers += [
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "1234567890.5",
        " ",
        "Not Washington",
    ]

    def make_line(columns=column_names, **overrides):
        row = (
            _generate_vehicle(rng, 2020)
            | {"vehicle_id": rng.choice([None, HOT_VEHICLE_ID, rng.randrange(60)])}
            | overrides
        )
        return csv_line(
            (row.get(name) for name in columns), rng.random() < 0.2
        ).replace("\n", " ")

    def make_lines(count, columns=column_names):
        return [make_line(columns) for _ in range(count)]

    valid = csv_line(make_vehicle().values())
    malformed = [
        valid[:40],
        valid + ",",
        valid + '"',
        '"' + valid,
        valid.replace("ACME", 'AC"ME'),
        " ",
        "",
        "," * 16,
    ]
    malformed += [
        valid.replace("ACME", text)
        for text in ('"AC"ME', ' "ACME"', '""', '""""', '","', '"a\\"', "a\rb")
    ]
    numeric_cases = [
        make_line(**{name: text})
        for text in numbers
        for name in ("legislative_district", "vehicle_id")
    ]
    files = {
        1: [HEADER],
        2: [HEADER, *make_lines(150), HEADER, BOM + HEADER, *malformed, valid, valid],
        3: [
            BOM + HEADER,
            *make_lines(10),
            BOM + HEADER,
            HEADER,
            make_line(city='"' * 9000 + "," * 9000),
        ],
        4: [
            BOM + csv_line(reversed(schema.CSV_HEADERS.values()), quote_all=True),
            *make_lines(20, column_names[::-1]),
        ],
        5: [
            'Make,Make,city,"No""te, 2",,,Model Year',
            *make_lines(9, ["make", "model", "city", "", "", "", "model_year"]),
        ],
        6: ["", *make_lines(3)],
        7: ['"' + HEADER, *make_lines(3), '"' + HEADER],
        8: [None, HEADER, *make_lines(3)],
        9: [HEADER, *numeric_cases],
        10: ["A,B,C,D", "1,1,1,", "-2147483648,2147483648,9223372036854775808,"],
        -1: ["State", "WA", '""', "OR\r"],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def _generate_tracts():
    rows = [
        (57000000001, "WA", "Alder", 900),
        (57000000002, "WA", "Alder", 0),
        (57000000003, "OR", "Alder", None),
        (57000000004, "WA", "Alder", 10),
        (57000000005, "WA", "Alder", 20),
        (5700000001, "WA", "Birch", -3),
    ]
    return [
        dict(zip(schema.CENSUS_TRACTS_SCHEMA.names, row, strict=True)) for row in rows
    ]


def _generate_rules():
    nan = float("nan")
    rules = [
        ("county", "not_null", {"mostly": nan}),
        ("county", "not_null", {"mostly": 0.5}),
        ("County", "not_null", {}),
        ("county", "NOT_NULL", {}),
        ("city", "length", {"min_value": 0.5, "max_value": nan}),
        ("city", "length", {}),
        ("postal_code", "length", {"min_value": 5.0, "max_value": 5.0, "mostly": 0.0}),
        ("electric_range", "between", {"min_value": nan, "max_value": 232.5}),
        ("electric_range", "between", {"min_value": 9.0, "max_value": 1.0}),
        ("vehicle_id", "between", {"max_value": float("inf"), "mostly": 2.0}),
        ("make", "between", {"min_value": 1.0}),
        ("legislative_district", "in_set", {"allowed_values": ["1", "09", None]}),
        ("state", "in_set", {"allowed_values": []}),
        ("state", "in_set", {"allowed_values": [None, ""]}),
        ("state", "in_set", {}),
        ("census_tract", "pattern", {"regex_text": "^57"}),
        ("model", "pattern", {"regex_text": ""}),
        ("model", "pattern", {"regex_text": "(unclosed"}),
        ("model", "pattern", {}),
    ]
    return [
        {"rule_id": 10 - 3 * i, "column_name": column, "rule_kind": kind} | params
        for i, (column, kind, params) in enumerate(rules)
    ]
