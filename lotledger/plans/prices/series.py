"""Unpivot wide price sheets, with one column per month, into a long-format time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import parse_period
from lotledger.functions.numbers import nan_to_null
from lotledger.operators.columns import melt, normalize_headers
from lotledger.operators.partitions import repartition_if_few_splits
from lotledger.plans import job
from lotledger.session import create_local_df
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.inputs import read_table
from lotledger.sources.stored import replace_table
from lotledger.sources.workbook_reader import (
    header_names,
    reject_files,
    scan_workbooks,
    quarantine_rejected_files,
    explode_sheet_rows,
)
from lotledger.sources.workbook_writer import write_workbooks

PRICES_TABLE = "median_prices"
WORKBOOKS_TABLE = "price_workbooks"
REGION_COLUMN = "region"
REGION_HEADER = "Region"


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide price table: a region column, then one column per month."""
    return normalize_headers(read_table(spark, data_dir, PRICES_TABLE))


def parse_header_dates(wide_df: DataFrame) -> DataFrame:
    """Return each price column's index, header and ``price_date`` (null if it isn't a date)."""
    price_columns = (name for name in wide_df.columns if name != REGION_COLUMN)
    headers = create_local_df(
        wide_df.sparkSession,
        enumerate(price_columns),
        "column_index int, header string",
    )
    return headers.withColumn(
        "price_date", parse_period(F.translate("header", "_", " "))
    )


def unpivot_prices(wide_df: DataFrame) -> DataFrame:
    """Unpivot the wide table to one row per cell, keeping empty cells and non-date columns."""
    cells = melt(
        wide_df,
        [name for name in wide_df.columns if name != REGION_COLUMN],
        keep=[REGION_COLUMN],
    )
    # The lookup has one row per column, so each header is parsed once rather than once per cell.
    with_dates = cells.join(F.broadcast(parse_header_dates(wide_df)), "column_index")
    return with_dates.select(
        REGION_COLUMN,
        "header",
        "price_date",
        nan_to_null("value").alias("price"),
        F.year("price_date").alias("price_year"),
    )


def scan_price_workbooks(files: DataFrame) -> DataFrame:
    """Scan files into row blocks, rejecting any that are unreadable or lack the region header."""
    has_region = F.array_position(header_names(), REGION_HEADER) > 0
    return reject_files(
        scan_workbooks(files), F.when(~has_region, f"lacks header: {REGION_HEADER}")
    )


def unpivot_sheets(blocks: DataFrame) -> DataFrame:
    """Unpivot every column with a header, except the region. Files may cover different months.

    ``price`` is null for non-numeric cells, and ``price_date`` is null for non-date headers.
    """

    def parse_header_cell(cell: Column, index: Column) -> Column:
        column_info = F.struct(
            (index + 1).alias("column_no"),
            F.coalesce(cell["date"], parse_period(cell["text"])).alias("price_date"),
        )
        return F.when(
            cell.isNotNull() & ~cell["text"].eqNullSafe(REGION_HEADER), column_info
        )

    sheet_rows = explode_sheet_rows(
        blocks,
        "file_id",
        F.array_position(header_names(), REGION_HEADER).cast("int").alias("region_no"),
        F.array_compact(F.transform("header", parse_header_cell)).alias("columns"),
    )
    return sheet_rows.select("*", F.inline("columns")).select(
        "file_id",
        "sheet_row",
        "column_no",
        F.try_element_at("cells", "region_no")["text"].alias(REGION_COLUMN),
        "price_date",
        F.try_element_at("cells", "column_no")["number"].alias("price"),
        F.year("price_date").alias("price_year"),
    )


@job
def prices_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide price table and store it as a long-format time series."""
    series = unpivot_prices(repartition_if_few_splits(read_prices(spark, data_dir)))
    return replace_table(
        series, f"{resolve_output_folder(spark, output_dir)}/prices_long"
    )


@job
def price_workbooks_to_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the downloaded price workbooks into one time series, and export it as workbooks."""
    folder = resolve_output_folder(spark, output_dir)
    blocks = scan_price_workbooks(read_table(spark, data_dir, WORKBOOKS_TABLE))
    series = unpivot_sheets(
        quarantine_rejected_files(blocks, f"{folder}/refused_price_workbooks")
    )
    write_workbooks(series, f"{folder}/long_price_workbooks")
    return series
