"""Input tables full of edge cases. All the odd and corrupted values are made up for the tests."""

import math
import random
from datetime import datetime

from lotledger.plans.fraud.transactions import FEATURES
from lotledger.plans.permits.export import (
    CENSUS_CODES,
    EXPORT_COLUMNS,
    UNIT_COUNTS,
    INTEGER_COLUMNS,
)
from tests.helpers import add_file, read_rows

DATES = [
    *(
        "2012-01-01",
        "2011-12-31 23:59:59",
        "2022-12-31 23:59:59",
        "2025-12-31 23:59:59",
    ),
    *(
        "  2/29/2024 ",
        "02/03/2022",
        "1899-12-31",
        "1900-02-28",
        "1900-03-01",
        "9999-12-31",
    ),
    # DST transitions in the test time zone: the first time is nonexistent, the second ambiguous.
    *("2022-03-13 02:30:00", "2022-11-06 01:30:00"),
    *(
        "2022-02-30",
        "13/1/2022",
        "2022-1-5",
        "2022-01-05T10:00:00",
        "2022-01-05 24:00:00",
    ),
    *("2022-01-05\n", "\t2022-01-05", "2022", "1/5/22", "", " ", "pending"),
]
TEXTS = [
    *("", " ", "C", "c", "C ", "NC", "É", "é", "e", "Z", "\ufb00", "\U0001f3e0", "nan"),
    *("a&b <c> \"d\" 'e'", "two\r\nlines\t", "bell\x07", "_x0041_", "%", "\\"),
    *("\U0001f3e0" * length for length in (50, 51, 100, 101, 255, 256)),
    *("X" * 100, "x" * 101),
]
DOUBLES = [math.nan, math.inf, -math.inf, 0.0, -0.0, 1.005, -2.675, 0.00000005, 1e-300]
DOUBLES += [
    999.99,
    999.994,
    999.995,
    -999.995,
    999.99999994,
    999.99999995,
    1000.0,
    -1e20,
]
UNITS = [0, -3, 2**31 - 1, -(2**31)]
FIELDS = [
    "",
    '""',
    "+1",
    "1.",
    ".5",
    "-0",
    "1e3",
    "1E-2",
    '"2.5"',
    '"1,204.50"',
    " 1",
    "1 ",
    ".",
]
FIELDS += [
    "1e",
    "NaN",
    "Infinity",
    "1d",
    "0x1F",
    "1_0",
    "١٢",
    "2",
    "9223372036854775808",
    "1\r2",
]


def write_edge_case_tables(source_dir, target_dir):
    """Copy the input tables, inject edge-case values and split each table across three files."""
    rng = random.Random(7)
    tables = {
        "permits_raw": _perturb_permits(read_rows(source_dir, "permits_raw"), rng),
        "permit_updates": _perturb_updates(source_dir, rng),
        "median_prices": _perturb_prices(read_rows(source_dir, "median_prices"), rng),
        "card_transactions": _perturb_payments(
            read_rows(source_dir, "card_transactions"), rng
        ),
        "card_feed": _perturb_feed(read_rows(source_dir, "card_feed"), rng),
        "transaction_files": _perturb_csv_files(
            read_rows(source_dir, "transaction_files"), rng
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_file(target_dir, name, rows[part::3])


def _edge_case_values(column):
    if column.endswith("_date"):
        return DATES
    if column in UNIT_COUNTS:
        return UNITS
    if EXPORT_COLUMNS[column] == "double":
        return (
            [math.nan, 0.0, 4.0]
            if column in (*INTEGER_COLUMNS, *CENSUS_CODES)
            else DOUBLES
        )
    return TEXTS if EXPORT_COLUMNS[column] == "string" else [1, 2, -1]


def _perturb_permits(rows, rng):
    for row in rows:
        for column in list(EXPORT_COLUMNS)[1:]:
            if rng.random() < (0.3 if column.endswith("_date") else 0.12):
                row[column] = rng.choice([None, *_edge_case_values(column)])
            elif rng.random() < 0.02:
                row[column] = None
    return rows


def _perturb_updates(source_dir, rng):
    rows = read_rows(source_dir, "permit_updates")
    for update_id, record in enumerate(
        read_rows(source_dir, "permits_raw")[:200], 1000
    ):
        overrides = {"update_id": update_id, "changed_at": datetime(2026, 3, 8, 2, 30)}
        if update_id % 2:
            overrides["permit_number"] = rng.randrange(20)
        rows.append(record | overrides)
    rows = _perturb_permits(rows, rng)
    return rows + rows[::7]


def _perturb_prices(rows, rng):
    region_names = [
        None,
        "",
        "  ",
        *(f" {row['region'].upper()} " for row in rows[:4] if row["region"]),
    ]
    rows += [rng.choice(rows) | {"region": name} for name in region_names]
    for row in rows:
        null_year, zero_year = (str(year) for year in rng.sample(range(2012, 2026), 2))
        for column in list(row)[1:]:
            if column.endswith((null_year, zero_year)):
                row[column] = 0.0 if column.endswith(zero_year) else None
            elif rng.random() < 0.1:
                row[column] = rng.choice([None, math.nan, math.inf, -math.inf])
    rows[5].update(dict.fromkeys(list(rows[5])[1:]))
    return rows + rows[:2]


def _perturb_payments(rows, rng):
    for row in rows:
        for feature in FEATURES:
            if rng.random() < 0.02:
                row[feature] = rng.choice(
                    [None, math.nan, math.inf, -math.inf, 2.0, -2.0]
                )
        if rng.random() < 0.1:
            row["v3"] = rng.choice([0.0, -0.0])
        if rng.random() < 0.03:
            row["class"] = rng.choice([2, -1])
        # v27 is a constant with no exact float representation; v28 varies only where v1 is null.
        row["v27"], row["v28"] = 0.1, 0.3 if row["v1"] is not None else 5.0
    rows[0] |= {"v1": None, "v28": 5.0}
    return rows


def _perturb_feed(rows, rng):
    rows = _perturb_payments(rows, rng)
    rows[1]["event_time"] = datetime(2026, 3, 8, 2, 30)
    rows[2]["event_time"] = datetime(2026, 4, 3, 23, 59, 59)
    return rows + rows[::5] + [rows[3]] * 30


def _perturb_csv_files(rows, rng):
    header, *lines = rows[0]["content"].splitlines()
    perturbed_lines = []
    for line in lines * 2:
        fields = line.split(",")
        fields[rng.choice([0, -1, rng.randrange(len(fields))])] = rng.choice(FIELDS)
        perturbed_lines.append(",".join(fields))
    contents = [
        "\r\n".join(
            [f"\ufeff{header}", *perturbed_lines, "", header, ",", " ", f"{lines[0]},"]
        ),
        f"{header}\n{lines[0]}\r",
        f"\n{lines[0]}\n",
        header,
    ]
    files = [
        {"file_id": n, "file_name": "x.csv", "content": c}
        for n, c in enumerate(contents, 50)
    ]
    return [*rows, *files, {"file_id": -1, "file_name": "empty.csv", "content": ""}]
