import os
from datetime import datetime

import pytest

from lotledger.plans.permits import workbooks
from lotledger.plans.permits.cleaning import clean_permits
from lotledger.plans.permits.export import CENSUS_CODES, EXPORT_COLUMNS, STAGING_TABLE
from lotledger.sources.stored import StoredTable
from lotledger.sources.workbook_writer import read_workbooks
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    permit,
    read_rows,
    collect_sorted_rows,
    uploads,
)
from tests.sheets import as_date, readable_sheets, workbook

CONDO_HEADER = "Condo Parcel or Plat (Y/N)"
HEADERS = [
    CONDO_HEADER if name.startswith("condo") else name.replace("_", " ").title()
    for name in EXPORT_COLUMNS
]


def sheet_row(**overrides):
    return [permit(1, **overrides).get(name) for name in EXPORT_COLUMNS]


@pytest.fixture(scope="module")
def sheets(sample_dir):
    return list(readable_sheets(read_rows(sample_dir, "permit_workbooks")))


def test_scan_matches_reference_reader(spark, sample_dir, sheets):
    def to_typed_cell(value):
        if isinstance(value, bool):
            return "boolean", str(value).lower(), None, None
        if isinstance(value, str):
            return "text", value, None, None
        if isinstance(value, float):
            return "number", None, value, None
        return "date", None, None, value

    expected = [
        (file_id, row, column, header.get(column), *to_typed_cell(value))
        for file_id, header, rows in sheets
        for row, cells in rows.items()
        for column, value in cells.items()
    ]
    assert_same_rows(workbooks.workbook_scan(spark, sample_dir).collect(), expected)


def test_date_scan_matches_reference_reader(spark, sample_dir, sheets, output_dir):
    expected = []
    for file_id, header, rows in sheets:
        first_column_by_header = {
            text.strip().lower(): column for column, text in reversed(header.items())
        }
        for row, cells in rows.items():
            permit_number, *dates = (
                cells.get(first_column_by_header.get(name))
                for name in workbooks.DATED_HEADERS
            )
            parsed_dates = (
                as_date(d, "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y") for d in dates
            )
            expected.append(
                (file_id, row, permit_number and int(permit_number), *parsed_dates)
            )
    scanned_df = workbooks.workbook_scan_dates(spark, sample_dir, output_dir)
    assert_same_rows(scanned_df.collect(), expected)
    unreadable_count = (
        StoredTable(spark, f"{output_dir}/unreadable_workbooks").read().count()
    )
    assert unreadable_count == len(read_rows(sample_dir, "permit_workbooks")) - len(
        sheets
    )


def test_workbook_staging_matches_clean_permits_sql(
    spark, sample_dir, sheets, tmp_path
):
    def cast_value(value, data_type):
        if value is None or data_type == "string":
            return value and str(value)
        return float(value) if data_type == "double" else int(value)

    def normalize_header(title):
        return title.strip().lower().replace(" ", "_")

    records = []
    for _, header, rows in sorted(sheets):
        names = list(map(normalize_header, header.values()))
        if all(names.count(normalize_header(title)) == 1 for title in HEADERS):
            columns = [
                list(header)[names.index(normalize_header(title))] for title in HEADERS
            ]
            for _, cells in sorted(rows.items()):
                values = map(
                    cast_value, map(cells.get, columns), EXPORT_COLUMNS.values()
                )
                records.append(
                    dict(zip(EXPORT_COLUMNS, values)) | {"objectid": len(records)}
                )
    staged_df = workbooks.permit_workbooks_to_staging(spark, sample_dir)
    normalized_codes = {
        code: staged_df[code].cast("bigint").cast("string") for code in CENSUS_CODES
    }
    export_dir = add_file(tmp_path, "permits_raw", records)
    assert records
    assert_matches_sql(
        staged_df.withColumns(normalized_codes), "clean_permits", export_dir
    )


def test_staging_keeps_latest_record_and_rejects_invalid_headers(
    spark, tmp_path, output_dir
):
    revised_row = sheet_row(
        project_address=12, census_block_2010="0012", geoid10=5.3e14, longitude="x"
    )
    files = uploads(
        workbook(
            HEADERS,
            sheet_row(),
            sheet_row(permit_number=2),
            sheet_row(permit_number=None),
        ),
        workbook(
            ["Extra", "Extra", *(f" {title.upper()} " for title in HEADERS[::-1])],
            [1, 2, *sheet_row(project_address="first")[::-1]],
            [1, 2, *revised_row[::-1]],
            [1, 2, *sheet_row(permit_number=2, issued_date=datetime(2011, 1, 1))[::-1]],
        ),
        workbook(HEADERS[:-2], sheet_row(permit_number=3)),
        workbook([*HEADERS, "SOURCE"], sheet_row(permit_number=4)),
        b"made-up junk",
    )
    data_dir = add_file(tmp_path, "permit_workbooks", files)
    staged_df = workbooks.permit_workbooks_to_staging(spark, data_dir, output_dir)

    columns = [
        "permit_number",
        "project_address",
        "census_block_2010",
        "geoid10",
        "longitude",
    ]
    assert collect_sorted_rows(staged_df, *columns) == [
        (None, "1 Main St", None, None, None),
        (1, "12", "0012", "530000000000000", None),
        (2, "1 Main St", None, None, None),
    ]
    rejected_df = StoredTable(
        spark, f"{output_dir}/{workbooks.REJECTED_WORKBOOKS_TABLE}"
    ).read()
    assert collect_sorted_rows(rejected_df, "file_id", "refusal") == [
        (3, "lacks headers: x, y"),
        (4, "repeats headers: source"),
        (5, "unreadable: File is not a zip file"),
    ]
    exported_df = read_workbooks(
        spark, f"{output_dir}/{workbooks.CLEANED_WORKBOOKS}", staged_df.schema
    )
    stored_df = StoredTable(spark, f"{output_dir}/{STAGING_TABLE}").read()
    assert (
        collect_sorted_rows(exported_df)
        == collect_sorted_rows(stored_df)
        == collect_sorted_rows(staged_df)
    )


def test_export_from_workbook_folder_is_readable_by_downstream_jobs(
    spark, sample_dir, tmp_path, output_dir
):
    (tmp_path / "permit_workbooks").mkdir()
    for file in read_rows(sample_dir, "permit_workbooks"):
        path = tmp_path / "permit_workbooks" / f"{file['file_id']}.xlsx"
        path.write_bytes(file["content"])
        os.utime(path, (file["file_id"], file["file_id"]))
    workbooks.permit_workbooks_to_export(spark, str(tmp_path), output_dir)
    expected_df = workbooks.permit_workbooks_to_staging(spark, sample_dir)
    assert collect_sorted_rows(clean_permits(spark, output_dir)) == collect_sorted_rows(
        expected_df
    )


def test_header_audit_renames_and_finds_collisions(spark, tmp_path):
    headers = [
        f" {CONDO_HEADER} ",
        "Issued Date",
        5,
        None,
        "PERMIT/issued date",
        "Zoning Class",
    ]
    files = uploads(workbook(headers), workbook(["Zoning Class"]), b"made-up junk")
    audit_df = workbooks.workbook_header_audit(
        spark, add_file(tmp_path, "permit_workbooks", files)
    )
    assert collect_sorted_rows(audit_df) == [
        (1, 1, headers[0], "condo_parcel_or_plat_ y_n ", "condo_parcel_or_plat", False),
        (1, 2, "Issued Date", "issued_date", "permit_issued_date", True),
        (1, 5, "PERMIT/issued date", "permit_issued_date", "permit_issued_date", True),
        (1, 6, "Zoning Class", "zoning_class", "zoning_classification", False),
        (2, 1, "Zoning Class", "zoning_class", "zoning_classification", False),
    ]


def test_header_audit_lists_all_sample_headers(spark, sample_dir, sheets):
    expected = [
        (file_id, *cell) for file_id, header, _ in sheets for cell in header.items()
    ]
    audit_df = workbooks.workbook_header_audit(spark, sample_dir)
    assert collect_sorted_rows(
        audit_df, "file_id", "column_no", "raw_header"
    ) == sorted(expected)
