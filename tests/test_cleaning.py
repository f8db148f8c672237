import csv
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from lotledger.plans.permits.cleaning import (
    clean_export,
    clean_permits,
    read_export,
    staging_replace,
)
from lotledger.plans.permits.export import (
    EXPORT_COLUMNS,
    STAGING_COLUMNS,
    STAGING_TABLE,
)
from lotledger.plans.permits.profiles import drop_sparse_columns
from lotledger.plans.permits.updates import staging_upsert
from lotledger.sources.catalog import Database
from lotledger.sources.stored import StoredTable
from tests.helpers import (
    add_file,
    assert_matches_sql,
    permit,
    collect_sorted_rows,
    update,
)

# Dummy URL and credentials; the tests never open a connection.
DATABASE = Database(
    "jdbc:mysql://db.invalid/city", {"user": "loader", "password": "made-up"}
)


def test_deduplication_keeps_last_recent_row_by_file_order_not_date(spark, tmp_path):
    rows = [
        permit(4, permit_number=2, issued_date="2010-01-01"),
        permit(3, permit_number=2, issued_date="2014-01-01"),
        permit(2, permit_number=1, issued_date="2013-01-01"),
        permit(1, permit_number=1, issued_date="2015-01-01"),
        permit(5, permit_number=1, issued_date="pending"),
    ]
    cleaned_df = clean_permits(spark, add_file(tmp_path, "permits_raw", rows))
    assert collect_sorted_rows(cleaned_df, "permit_number", "permit_issued_date") == [
        (1, datetime(2013, 1, 1)),
        (2, datetime(2014, 1, 1)),
    ]


@pytest.mark.parametrize(
    "column", ["council_district", "quarter_final", "year_finaled"]
)
@pytest.mark.parametrize("issued", ["2020-01-01", None])
def test_fractional_value_in_any_row_fails_and_leaves_staging_unchanged(
    spark, tmp_path, output_dir, column, issued
):
    data_dir = add_file(tmp_path, "permits_raw", [permit(1)])
    clean_permits(spark, data_dir, output_dir)
    add_file(data_dir, "permits_raw", [permit(2, issued_date=issued, **{column: 2.7})])
    with pytest.raises(Exception, match=f"{column} must be a whole number, not 2.7"):
        clean_permits(spark, data_dir, output_dir)
    assert StoredTable(spark, f"{output_dir}/{STAGING_TABLE}").read().count() == 1


def test_rejects_export_with_missing_columns(spark, small_dir):
    with pytest.raises(ValueError, match="Missing columns: source, sort"):
        clean_export(read_export(spark, small_dir).drop("sort", "source"))


def test_csv_export_with_raw_headers_matches_parquet_after_cleaning(
    spark, small_dir, tmp_path
):
    export_df = (
        read_export(spark, small_dir).replace("", None).replace(float("nan"), None)
    )
    headers = [
        name.replace("_y_n", " (Y/N)").replace("_", " ").title()
        for name in export_df.columns
    ]
    export_df.toDF(*headers).write.csv(
        f"{tmp_path}/permits_raw.csv",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    csv_df = clean_permits(spark, str(tmp_path))
    parquet_df = clean_permits(spark, small_dir)
    assert csv_df.dtypes == parquet_df.dtypes
    assert collect_sorted_rows(csv_df) == collect_sorted_rows(
        parquet_df.replace("", None)
    )


def test_csv_export_preserves_leading_zeros_and_rejects_fractional_counts(
    spark, tmp_path
):
    def clean_csv(**overrides):
        with open(tmp_path / "permits_raw.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, EXPORT_COLUMNS)
            writer.writeheader()
            writer.writerow(permit(1, **overrides))
        return clean_permits(spark, str(tmp_path))

    cleaned_df = clean_csv(geoid10="060750101001", new_units_permitted="2.0")
    assert collect_sorted_rows(cleaned_df, "geoid10", "new_units_permitted") == [
        ("060750101001", 2)
    ]
    assert collect_sorted_rows(
        clean_csv(new_units_permitted="NaN"), "new_units_permitted"
    ) == [(None,)]
    with pytest.raises(
        Exception, match="new_units_permitted must be of type int, not 2.7"
    ):
        clean_csv(new_units_permitted=2.7)


def test_upsert_accepts_csv_updates(spark, tmp_path):
    record = update(
        5, 1, changed_at="2026-04-01 10:00:00", geoid10="0607", new_units_permitted=9
    )
    with open(tmp_path / "permit_updates.csv", "w", newline="") as file:
        writer = csv.DictWriter(
            file, ["update_id", "changed_at", *list(EXPORT_COLUMNS)[1:]]
        )
        writer.writeheader()
        writer.writerow(record)
    merged_df = staging_upsert(
        spark, add_file(tmp_path, "permits_raw", [permit(1), permit(2)])
    )
    assert collect_sorted_rows(merged_df, "action", "new_units_permitted") == [
        ("kept", 2),
        ("updated", 9),
    ]


def test_staging_overwrites_catalog_table_with_different_schema(
    spark, tmp_path, output_dir
):
    spark.range(3).write.saveAsTable("old_staging")
    data_dir = add_file(
        tmp_path, "permits_raw", [permit(1, project_address=""), permit(2)]
    )
    for _ in range(2):
        staging_replace(spark, data_dir, output_dir, table="old_staging")
    staging_df = spark.table("old_staging")
    assert staging_df.columns == list(STAGING_COLUMNS)
    assert collect_sorted_rows(staging_df, "permit_number", "project_address") == [
        (1, ""),
        (2, "1 Main St"),
    ]


@contextmanager
def stand_in_database(copies=1):
    """Mock JDBC so that writes are recorded and reads return the written rows ``copies`` times."""

    def fake_read(*_args, **_kwargs):
        return reduce(DataFrame.union, [mock_write.call_args.args[0]._df] * copies)

    with (
        mock.patch.object(DataFrameWriter, "jdbc", autospec=True) as mock_write,
        mock.patch.object(DataFrameReader, "jdbc", fake_read),
    ):
        yield mock_write


def test_staging_writes_to_given_jdbc_database_in_batches(spark, small_dir):
    with stand_in_database() as mock_write:
        result_df = staging_replace(spark, small_dir, database=DATABASE)
    writer, url, table, mode, properties = mock_write.call_args.args
    assert (url, table, mode) == (DATABASE.url, STAGING_TABLE, "overwrite")
    assert properties.items() >= {"batchsize": "5000", **DATABASE.properties}.items()
    assert writer._df.columns == list(STAGING_COLUMNS)
    assert_matches_sql(result_df, "staging_replace", small_dir)
    assert "made-up" not in repr(DATABASE)


def test_load_fails_when_jdbc_write_duplicates_rows(spark, small_dir):
    with (
        stand_in_database(copies=2),
        pytest.raises(RuntimeError, match="load it again"),
    ):
        staging_replace(spark, small_dir, database=DATABASE)


def test_drops_only_unprotected_columns_above_missing_threshold(
    spark, tmp_path, output_dir
):
    rows = [permit(1, x=1.0, y=float("nan"), source=""), permit(2, source="")]
    data_dir = add_file(tmp_path, "permits_raw", rows)
    columns_df = drop_sparse_columns(spark, data_dir, output_dir, max_missing=1)
    stored_df = StoredTable(spark, f"{output_dir}/permits_dense").read()
    assert {"x", "source", "final_date"} <= set(
        stored_df.columns
    ) and "y" not in stored_df.columns
    assert collect_sorted_rows(columns_df, "position", "column_name") == list(
        enumerate(stored_df.columns, 1)
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        read_export(spark, data_dir), *stored_df.columns
    )
