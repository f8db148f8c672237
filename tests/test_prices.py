import math
from datetime import date, datetime

import pytest

from lotledger.functions.dates import MONTH_NAMES
from lotledger.plans.prices.analysis import supply_price_correlation
from lotledger.plans.prices.merging import (
    PriceSeries,
    price_revisions,
    price_series_upsert,
)
from lotledger.plans.prices.series import price_workbooks_to_long
from lotledger.sources.stored import KeyedTable, StoredTable
from lotledger.sources.workbook_writer import read_workbooks
from tests.helpers import (
    Stop,
    add_file,
    assert_same_rows,
    permit,
    read_rows,
    collect_sorted_rows,
    stopping,
    uploads,
)
from tests.sheets import as_date, readable_sheets, workbook


@pytest.fixture(scope="module")
def slow_series(sample_dir):
    series = []
    for file_id, header, rows in readable_sheets(
        read_rows(sample_dir, "price_workbooks")
    ):
        region_columns = [
            column for column, title in header.items() if title == "Region"
        ]
        for row, cells in rows.items() if region_columns else ():
            for column in header.keys() - region_columns:
                day = as_date(header[column], "%Y-%m-%d", "%B %Y")
                price = cells[column] if isinstance(cells.get(column), float) else None
                region = cells.get(region_columns[0])
                series.append(
                    (file_id, row, column, region, day, price, day and day.year)
                )
    return sorted(series)


def test_long_series_matches_reference_reader(
    spark, sample_dir, slow_series, output_dir
):
    series_df = price_workbooks_to_long(spark, sample_dir, output_dir)
    assert collect_sorted_rows(series_df) == slow_series
    exported_df = read_workbooks(
        spark, f"{output_dir}/long_price_workbooks", series_df.schema
    )
    assert collect_sorted_rows(exported_df) == slow_series


@pytest.fixture(scope="module")
def histories(slow_series):
    """Map each ``(region, month)`` key to its ordered ``(price, file_id)`` observations."""
    history_by_key = {}
    for file_id, _, _, region, day, price, _ in slow_series:
        if (region or "").strip(" ") and day and price is not None:
            key = region.strip(" ").lower(), day.date().replace(day=1)
            history_by_key.setdefault(key, []).append((price, file_id))
    return history_by_key


@pytest.mark.parametrize("loads", [1, 3])
def test_price_upsert_matches_reference_merge(spark, sample_dir, histories, loads):
    expected = [
        (*key, *history[-1], len(history)) for key, history in histories.items()
    ]
    assert_same_rows(
        price_series_upsert(spark, sample_dir, loads=loads).collect(), expected
    )


def test_revisions_list_months_with_multiple_distinct_prices(
    spark, sample_dir, histories
):
    prices = {
        key: [price for price, _ in history] for key, history in histories.items()
    }
    expected = [
        (*key, len(p), p[0], p[-1], max(p) - min(p)) for key, p in prices.items()
    ]
    revisions = price_revisions(spark, sample_dir).collect()
    assert revisions
    assert_same_rows(revisions, [row for row in expected if row[-1]])


def test_unpivot_keeps_rows_with_malformed_headers_and_cells(
    spark, tmp_path, output_dir
):
    header = [" MARCH 2020 ", "Region", None, datetime(2021, 1, 15, 6)]
    header += ["Mar 2020", 2020, "2020-02-30"]
    files = uploads(
        workbook(header, [1, " A", 2, "$415K", 4], [], [None, None, 5]),
        workbook(["region", "2020-01-01"], ["B", 1]),
    )
    data_dir = add_file(tmp_path, "price_workbooks", files)
    series_df = price_workbooks_to_long(spark, data_dir, output_dir)
    assert collect_sorted_rows(series_df.filter("sheet_row = 2")) == [
        (1, 2, 1, " A", datetime(2020, 3, 1), 1.0, 2020),
        (1, 2, 4, " A", datetime(2021, 1, 15, 6), None, 2021),
        (1, 2, 5, " A", None, 4.0, None),
        (1, 2, 6, " A", None, None, None),
        (1, 2, 7, " A", None, None, None),
    ]
    other_df = series_df.filter("sheet_row != 2")
    assert (
        collect_sorted_rows(other_df, "sheet_row", "region", "price")
        == [(4, None, None)] * 5
    )
    rejected_df = StoredTable(spark, f"{output_dir}/refused_price_workbooks").read()
    assert collect_sorted_rows(rejected_df, "file_id", "refusal") == [
        (2, "lacks header: Region")
    ]


def test_merge_handles_out_of_order_files_replays_and_failure(spark, output_dir):
    files_df = spark.createDataFrame(
        uploads(
            workbook(
                ["Region", "2020-01-01", "February 2020"], ["A", 1, 2], [" ", 7, 7]
            ),
            workbook(["Region", datetime(2020, 1, 31), "2020-02-01"], [" a", 3, "n/a"]),
            b"made-up junk",
        )
    )
    series = PriceSeries(spark, output_dir)
    series.merge(files_df.filter("file_id > 1"))
    with pytest.raises(Stop), stopping(KeyedTable, "apply"):
        series.merge(files_df)
    series.merge(files_df)
    series.merge(files_df)

    columns = ["region", "price_month", "price", "file_id", "observation_count"]
    assert collect_sorted_rows(series.table.read(), *columns) == [
        ("a", date(2020, 1, 1), 3.0, 2, 2),
        ("a", date(2020, 2, 1), 2.0, 1, 1),
    ]
    log_df = series.file_log()
    assert collect_sorted_rows(log_df, "file_id", log_df.refusal.isNull()) == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_supply_correlation_is_null_for_constant_price(spark, tmp_path):
    month_counts = {2012: 12, 2013: 7, 2014: 3}
    prices = {
        f"{month}_{year}": 415000.1 if index < count else math.nan
        for year, count in month_counts.items()
        for index, month in enumerate(MONTH_NAMES)
    }
    add_file(tmp_path, "median_prices", [{"region": "HARBOR ", **prices}])
    data_dir = add_file(tmp_path, "permits_raw", [permit(1, issued_date="2013-02-03")])
    assert collect_sorted_rows(supply_price_correlation(spark, data_dir)) == [
        ("harbor", 3, 1, None)
    ]
