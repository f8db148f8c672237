"""Ingestion of permit workbooks, and export of cleaned permits to workbooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.numbers import literal_array
from lotledger.functions.text import name_key, normalize_header, apply_renames
from lotledger.operators.columns import normalize_headers
from lotledger.operators.joins import join_lookup
from lotledger.operators.numbering import with_sorted_row_numbers
from lotledger.plans import job
from lotledger.plans.permits.cleaning import clean_export, read_export
from lotledger.plans.permits.export import (
    CENSUS_CODES,
    EXPORT_COLUMNS,
    EXPORT_TABLE,
    HEADER_ALIASES,
    HEADER_RENAMES,
    STAGING_TABLE,
    WORKBOOKS_TABLE,
)
from lotledger.sources.folders import materialize, resolve_output_folder
from lotledger.sources.inputs import read_table
from lotledger.sources.stored import replace_table
from lotledger.sources.workbook_reader import (
    select_file_entries,
    header_names,
    reject_files,
    scan_workbooks,
    quarantine_rejected_files,
    explode_sheet_cells,
    select_sheet_columns,
)
from lotledger.sources.workbook_writer import read_workbooks, write_workbooks
from lotledger.sources.xlsx import MAX_SHEET_ROWS

REJECTED_WORKBOOKS_TABLE = "refused_permit_workbooks"
CLEANED_WORKBOOKS = "cleaned_permit_workbooks"

DATED_HEADERS = {
    "permit number": "bigint",
    "application date": "timestamp_ntz",
    "issued date": "timestamp_ntz",
    "final date": "timestamp_ntz",
}
# One column of each type, read back to verify that the export round-trips without loss.
READ_BACK_COLUMNS = (
    "permit_number",
    "project_address",
    "permit_issued_date",
    "new_units_permitted",
    "longitude",
    "geoid10",
    "unit_mismatch",
)


def export_name(header: Column) -> Column:
    """Map a raw header to its export column name."""
    return apply_renames(normalize_header(header), HEADER_ALIASES)


def parse_export_workbooks(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse uploaded workbooks into the export's 60 columns, plus ``file_id`` and ``sheet_row``.

    Files that are unreadable, or have a missing or duplicate required header, are recorded at
    ``quarantine_path`` and produce no rows. Column order and extra columns are ignored.
    """
    expected = literal_array(list(EXPORT_COLUMNS), "string")
    names = F.col("names")
    missing = F.array_except(expected, names)
    all_duplicates = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    duplicates = F.array_intersect(expected, all_duplicates)
    reason = F.coalesce(
        _header_error_message("lacks", missing),
        _header_error_message("repeats", duplicates),
    )
    blocks = scan_workbooks(files).withColumn("names", header_names(export_name))
    valid_blocks = quarantine_rejected_files(
        reject_files(blocks, reason).drop("names"), quarantine_path
    )
    # Read census codes as strings to preserve leading zeros in text cells.
    column_types = EXPORT_COLUMNS | dict.fromkeys(CENSUS_CODES, "string")
    return select_sheet_columns(
        valid_blocks, column_types, header_names(export_name), keep=["file_id"]
    )


def stage_workbooks(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the staging table with the cleaned permits from the uploaded workbooks."""
    files = read_table(spark, data_dir, WORKBOOKS_TABLE)
    export = parse_export_workbooks(files, f"{output_dir}/{REJECTED_WORKBOOKS_TABLE}")
    cleaned = clean_export(export, order_by=["file_id", "sheet_row"])
    return replace_table(cleaned, f"{output_dir}/{STAGING_TABLE}")


@job
def permit_workbooks_to_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and load the uploaded workbooks into the staging table, then export it as workbooks.

    Permits are deduplicated by keeping the last record in upload order, then sheet row order.
    """
    folder = resolve_output_folder(spark, output_dir)
    staged = stage_workbooks(spark, data_dir, folder)
    write_workbooks(staged, f"{folder}/{CLEANED_WORKBOOKS}")
    return staged


@job
def permit_workbooks_to_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the uploaded workbooks as a raw export table, which every other permit job can read.

    Each file has its own ``objectid`` sequence, so the id is regenerated from the file's position
    in upload order and the sheet row.
    """
    folder = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, WORKBOOKS_TABLE)
    export = parse_export_workbooks(files, f"{folder}/{REJECTED_WORKBOOKS_TABLE}")
    file_positions = materialize(
        with_sorted_row_numbers(files.select("file_id"), "place", ["file_id"])
    )
    objectid = F.col("place") * MAX_SHEET_ROWS + F.col("sheet_row")
    renumbered = join_lookup(export, file_positions, ["file_id"]).withColumn(
        "objectid", objectid
    )
    return replace_table(renumbered.select(*EXPORT_COLUMNS), f"{folder}/{EXPORT_TABLE}")


@job
def workbook_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every cell of the uploaded workbooks with its type, without assuming a schema."""
    blocks = scan_workbooks(read_table(spark, data_dir, WORKBOOKS_TABLE))
    return explode_sheet_cells(_filter_readable_blocks(blocks, output_dir), "file_id")


@job
def workbook_scan_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the permit number and its three dates from every row of the uploaded workbooks."""
    files = read_table(spark, data_dir, WORKBOOKS_TABLE)
    blocks = _filter_readable_blocks(
        scan_workbooks(files, only=DATED_HEADERS), output_dir
    )
    dates = select_sheet_columns(
        blocks, DATED_HEADERS, header_names(name_key), keep=["file_id"]
    )
    return normalize_headers(dates)


@job
def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each uploaded header to its staging column name, and flag collisions within a file."""
    entries = select_file_entries(
        scan_workbooks(read_table(spark, data_dir, WORKBOOKS_TABLE), only=())
    )
    final_names = header_names(
        lambda header: apply_renames(normalize_header(header), HEADER_RENAMES)
    )
    headers = entries.select("file_id", final_names.alias("finals"), "header").select(
        "file_id", "finals", F.posexplode(header_names()).alias("index", "raw_header")
    )
    final_name = F.get("finals", "index")
    return headers.dropna(subset="raw_header").select(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        "raw_header",
        normalize_header(F.col("raw_header")).alias("normalized_header"),
        final_name.alias("final_name"),
        (F.size("finals") - F.size(F.array_remove("finals", final_name)) > 1).alias(
            "collides"
        ),
    )


@job
def workbook_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned permits as workbooks, and read back one column of each type."""
    cleaned = clean_export(read_export(spark, data_dir))
    path = f"{resolve_output_folder(spark, output_dir)}/{CLEANED_WORKBOOKS}"
    write_workbooks(cleaned, path)
    return read_workbooks(spark, path, cleaned.select(*READ_BACK_COLUMNS).schema)


def _filter_readable_blocks(blocks: DataFrame, output_dir: str | None) -> DataFrame:
    folder = resolve_output_folder(blocks.sparkSession, output_dir)
    return quarantine_rejected_files(blocks, f"{folder}/unreadable_workbooks")


def _header_error_message(verb: str, names: Column) -> Column:
    message = F.concat(F.lit(f"{verb} headers: "), F.array_join(names, ", "))
    return F.when(F.size(names) > 0, message)
