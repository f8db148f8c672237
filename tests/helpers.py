"""Helpers for building small input tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from lotledger.expected import load_expected_sql
from lotledger.plans.fraud.transactions import FEATURES
from lotledger.plans.permits.export import EXPORT_COLUMNS
from lotledger.sources.stored import VersionedFolder

ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
    "string": "string",
}
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}

EXPORT_FIELDS = [(name, ARROW_TYPES[dtype]) for name, dtype in EXPORT_COLUMNS.items()]
PAYMENT_FIELDS = [*((name, pa.float64()) for name in FEATURES), ("class", pa.int32())]
FILE_FIELDS = [("file_id", pa.int64()), ("file_name", pa.string())]
SCHEMAS = {
    "permits_raw": EXPORT_FIELDS,
    "permit_updates": [
        ("update_id", pa.int64()),
        ("changed_at", pa.timestamp("us")),
        *EXPORT_FIELDS[1:],
    ],
    "card_transactions": [("id", pa.int64()), *PAYMENT_FIELDS],
    "card_feed": [
        ("id", pa.int64()),
        ("event_time", pa.timestamp("us")),
        *PAYMENT_FIELDS,
    ],
    "permit_workbooks": [*FILE_FIELDS, ("content", pa.binary())],
    "price_workbooks": [*FILE_FIELDS, ("content", pa.binary())],
    "transaction_files": [*FILE_FIELDS, ("content", pa.string())],
}

# A synthetic permit that passes every validation check.
VALID_PERMIT = {
    "permit_stage": "Issued",
    "type_of_permit": "New",
    "project_address": "1 Main St",
    "neighborhood": "Harbor",
    "new_units_permitted": 2,
    "demolished_units_permitted": 1,
    "net_units_permitted": 1,
    "type_of_dwelling_unit": "Townhouse",
    "type_of_dwelling_unit_per_code": "TH",
    "issued_date": "2023-05-06",
    "zoning_primary_zone": "LR1",
    "zoning_class": "C",
    "zoning_report_zone": "LR1",
}


def permit(objectid, **values):
    return {**VALID_PERMIT, "objectid": objectid, "permit_number": objectid, **values}


def update(update_id, permit_number, **values):
    key_fields = {
        "update_id": update_id,
        "changed_at": update_id,
        "permit_number": permit_number,
    }
    return {**VALID_PERMIT, **key_fields, **values}


def uploads(*contents, first_id=1):
    return [
        {"file_id": file_id, "file_name": f"upload{file_id}", "content": content}
        for file_id, content in enumerate(contents, first_id)
    ]


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def add_file(data_dir, name, rows):
    """Append the rows to an input table as a new Parquet file and return the data directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(SCHEMAS[name]) if name in SCHEMAS else None
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_number}.parquet"
    )
    return str(data_dir)


def run_sql(name, data_dir):
    """Run the named SQL file in DuckDB and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(load_expected_sql(name))
        types = (
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        )
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result_df, name, data_dir):
    expected_dtypes, expected_rows = run_sql(name, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    unexpected = sorted((actual - expected).elements(), key=_row_sort_key)
    missing = sorted((expected - actual).elements(), key=_row_sort_key)
    assert len(unexpected) == len(missing), (unexpected[:3], missing[:3])
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    """Capture the physical plan for every Parquet write, checkpoint and ``freqItems`` call."""
    plans = []

    def spy_on(owner, name, get_df=lambda df: df):
        original = getattr(owner, name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self).select("*")))
            return original(self, *args, **kwargs)

        return mock.patch.object(owner, name, wrapper)

    with (
        spy_on(DataFrameWriter, "parquet", lambda writer: writer._df),
        spy_on(DataFrame, "checkpoint"),
        spy_on(DataFrame, "freqItems"),
    ):
        yield plans


def _row_sort_key(row):
    doubles = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], doubles


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return got == wanted


class Stop(Exception):
    """Raised by a test to simulate a failure."""


@contextmanager
def stopping(owner, name, when=lambda *args: True):
    """Patch a function to raise ``Stop`` instead of running if ``when(*args)`` holds."""
    original = getattr(owner, name)

    def wrapper(*args):
        if when(*args):
            raise Stop("stopped by the test")
        return original(*args)

    with mock.patch.object(owner, name, wrapper):
        yield


def fail_before_publish(table):
    """Inject a failure just before a version of the named table is published."""
    return stopping(
        VersionedFolder, "publish", lambda folder, _: folder.path.endswith(table)
    )
