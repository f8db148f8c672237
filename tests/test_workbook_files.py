import io
import math
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom

import pytest

from lotledger.sources import xlsx
from lotledger.sources.workbook_reader import (
    CELLS_PER_BLOCK,
    select_file_entries,
    header_names,
    scan_workbooks,
    explode_sheet_cells,
    select_sheet_columns,
)
from lotledger.sources.workbook_writer import read_workbooks, write_workbooks
from tests.awkward import TEXTS
from tests.helpers import collect_sorted_rows
from tests.sheets import rows_xml, workbook, workbook_from_xml


def scan(spark, *contents, only=None):
    files_df = spark.createDataFrame(
        list(enumerate(contents, 1)), "file_id long, content binary"
    )
    return scan_workbooks(files_df, only)


def test_reads_all_cell_types(spark):
    shared_strings = """<si><t>Name</t></si><si><t/></si>
        <si><r><rPr/><t xml:space="preserve"> two </t></r><r><t>runs</t></r>
        <rPh><t>x</t></rPh></si>"""
    content = workbook_from_xml(
        """<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>7</v></c></row>
        <row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3" t="b"><v>0</v></c>
          <c r="C3" t="e"><v>#N/A</v></c><c r="D3" t="s"><v>1</v></c><c r="E3" s="1"/>
          <c r="AA3" s="3"><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>a_x000D_b</v></c></row>
        <row><c s="2"><v>45000.499999999</v></c><c t="d"><v>2020-02-03T04:05:06</v></c>
          <c s="1"><v>59</v></c><c s="1"><v>1e12</v></c></row>
        <row r="9"><c r="A9" t="e"><v>#REF!</v></c></row>""",
        shared_strings,
    )
    assert collect_sorted_rows(explode_sheet_cells(scan(spark, content))) == [
        (3, 1, "Name", "text", " two runs", None, None),
        (3, 2, None, "boolean", "false", None, None),
        (3, 27, None, "number", None, 2.0, None),
        (3, 28, None, "text", "a\rb", None, None),
        (4, 1, "Name", "date", None, None, datetime(2023, 3, 15, 12)),
        (4, 2, None, "date", None, None, datetime(2020, 2, 3, 4, 5, 6)),
        (4, 3, None, "date", None, None, datetime(1900, 2, 28)),
        (4, 4, None, "number", None, 1e12, None),
    ]


def test_dates_use_each_workbooks_date_system(spark):
    row_xml = '<row r="2"><c s="1"><v>366</v></c></row>'
    blocks_df = scan(
        spark, workbook_from_xml(row_xml), workbook_from_xml(row_xml, from_1904=True)
    )
    assert collect_sorted_rows(
        explode_sheet_cells(blocks_df, "file_id"), "file_id", "date_value"
    ) == [
        (1, datetime(1900, 12, 31)),
        (2, datetime(1905, 1, 1)),
    ]


def test_corrupt_files_are_rejected_without_partial_rows(spark):
    multi_block_xml = rows_xml(["n"], *([n] for n in range(2 * CELLS_PER_BLOCK)))
    valid_file = workbook_from_xml(multi_block_xml)
    empty_zip = io.BytesIO()
    zipfile.ZipFile(empty_zip, "w").close()
    # Files corrupted on purpose for this test.
    corrupt_files = [
        b"",
        b"Export timed out",
        valid_file[: len(valid_file) // 2],
        empty_zip.getvalue(),
        workbook_from_xml(multi_block_xml + "<row><c>"),
        workbook_from_xml(multi_block_xml + '<row><c t="s"><v>5</v></c></row>'),
        workbook_from_xml('<row r="2"><c r="ZZZZZ2"><v>5</v></c></row>'),
    ]
    blocks_df = scan(spark, valid_file, *corrupt_files)
    assert collect_sorted_rows(
        explode_sheet_cells(blocks_df, "file_id").groupBy("file_id").count()
    ) == [(1, 2 * CELLS_PER_BLOCK)]
    rejection_reasons = [
        reason
        for _, reason in collect_sorted_rows(
            select_file_entries(blocks_df), "file_id", "refusal"
        )
    ]
    assert [reason is None for reason in rejection_reasons] == [True] + [False] * len(
        corrupt_files
    )


@pytest.mark.parametrize("only", [None, ["n", "when"]])
def test_resolves_columns_by_header_in_any_layout(spark, only):
    blocks_df = scan(
        spark,
        workbook(
            ["other", "n", "n", "when"],
            ["x", 1, 9, " 1/2/2020"],
            ["y"],
            [None, 2.5, 9, 44000],
        ),
        workbook(["when"], [datetime(2021, 3, 4, 5, 6, 7)], [], ["2021-02-30"]),
        workbook(["n"]),
        only=only,
    )
    column_types = {"n": "int", "when": "timestamp_ntz"}
    assert collect_sorted_rows(
        select_sheet_columns(blocks_df, column_types, header_names(), ["file_id"])
    ) == [
        (1, 2, 1, datetime(2020, 1, 2)),
        (1, 3, None, None),
        (1, 4, None, None),
        (2, 2, None, datetime(2021, 3, 4, 5, 6, 7)),
        (2, 4, None, None),
    ]


def test_export_round_trip_is_lossless(spark, output_dir):
    values_by_column = {
        "`a <b> & c.d` string": [text for text in TEXTS if text]
        + ["_x005F_", "\uffff\x00", "a_x"],
        "`Price $` double": [
            0.1,
            -0.0,
            1e-300,
            1e300,
            math.inf,
            -math.inf,
            530330001001000.0,
        ],
        "n long": [0, -5, 2**53 + 1, -(2**63)],
        "exact decimal(10,7)": [Decimal("-122.1234567")],
        "flag boolean": [True, False],
        "day date": [date(2024, 2, 29)],
        "moment timestamp_ntz": [
            datetime(1, 1, 1),
            datetime(1899, 12, 31, 23, 59, 59),
            datetime(1900, 2, 28, 23, 59, 59),
            datetime(1900, 3, 1),
            datetime(2022, 3, 13, 2, 30),
            datetime(9999, 12, 31, 23, 59, 59),
        ],
    }
    rows = [
        (
            key,
            *(
                values[key] if key < len(values) else None
                for values in values_by_column.values()
            ),
        )
        for key in range(40)
    ]
    df = spark.createDataFrame(rows, ", ".join(["key int", *values_by_column]))
    write_workbooks(df, output_dir)
    assert collect_sorted_rows(read_workbooks(spark, output_dir, df.schema)) == rows


def test_export_splits_into_valid_files_with_headers(spark, output_dir):
    export_dir = write_workbooks(
        spark.range(25, numPartitions=1), output_dir, rows_per_file=10
    )
    row_counts = []
    for path in sorted(Path(export_dir).glob("*.xlsx")):
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            parts = {
                name: minidom.parseString(archive.read(name))
                for name in archive.namelist()
            }
        rows = parts["xl/worksheets/sheet1.xml"].getElementsByTagName("row")
        assert rows[0].getElementsByTagName("t")[0].firstChild.data == "id"
        row_counts.append(len(rows) - 1)
    assert row_counts == [10, 10, 5]


def test_empty_export_overwrites_previous_export(spark, output_dir):
    write_workbooks(spark.range(5), output_dir)
    export_dir = write_workbooks(spark.range(0), output_dir)
    assert len(list(Path(export_dir).glob("*.xlsx"))) == 1
    assert read_workbooks(spark, output_dir, spark.range(0).schema).count() == 0


def test_reading_corrupt_export_raises(spark, output_dir):
    export_dir = write_workbooks(spark.range(5), output_dir)
    Path(export_dir, "stray.xlsx").write_bytes(b"made-up junk")
    with pytest.raises(Exception, match="stray.xlsx is unreadable"):
        read_workbooks(spark, output_dir, spark.range(0).schema).collect()


def test_rejects_rows_per_file_exceeding_sheet_limit(spark, output_dir):
    with pytest.raises(ValueError, match="A sheet holds"):
        write_workbooks(spark.range(1), output_dir, rows_per_file=xlsx.MAX_SHEET_ROWS)
