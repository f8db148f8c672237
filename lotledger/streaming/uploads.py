"""Streaming ingestion of uploaded permit workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import name_key
from lotledger.plans import job
from lotledger.plans.permits.export import WORKBOOKS_TABLE
from lotledger.sources.folders import checkpoint, resolve_output_folder
from lotledger.sources.inputs import locate_table, list_skipped_uploads
from lotledger.sources.stored import AppendedTable
from lotledger.sources.workbook_reader import (
    CELL_TYPE,
    select_file_entries,
    header_names,
    scan_workbooks,
    select_sheet_columns,
    explode_sheet_rows,
)
from lotledger.streaming.runner import (
    MAX_FILES_PER_BATCH,
    process_available,
    read_stream,
)

UNITS_HEADER = "new units permitted"
LANDING_SCHEMA = f"file_id bigint, sheet_row int, cells array<{CELL_TYPE}>"
FILE_LOG_SCHEMA = f"""
    file_id bigint, file_name string, status string, row_count bigint, new_units bigint,
    refusal string, header array<{CELL_TYPE}>
"""
UNREADABLE_SCHEMA = "file_id bigint, file_name string, refusal string"


def build_file_log_entries(blocks_df: DataFrame) -> DataFrame:
    """Return each file's status and header, with control totals for rows and new units."""
    rows_df = select_sheet_columns(
        blocks_df, {UNITS_HEADER: "double"}, header_names(name_key), ["file_id"]
    )
    totals_df = rows_df.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.sum(UNITS_HEADER).try_cast("bigint").alias("new_units"),
    )
    entries_df = select_file_entries(blocks_df).join(totals_df, "file_id", "left")
    return entries_df.select(
        "file_id",
        "file_name",
        F.when(F.isnull("refusal"), "loaded").otherwise("unreadable").alias("status"),
        F.zeroifnull("row_count").alias("row_count"),
        F.zeroifnull("new_units").alias("new_units"),
        "refusal",
        "header",
    )


@job
def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each uploaded workbook into the landing table exactly once and return the file log.

    Rows are stored as arrays of typed cells regardless of layout; headers are kept in the file log.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_uploads"
    landing_table = AppendedTable(spark, f"{job_dir}/landing", LANDING_SCHEMA)
    unreadable_table = AppendedTable(
        spark, f"{job_dir}/unreadable_workbooks", UNREADABLE_SCHEMA
    )
    file_log = AppendedTable(spark, f"{job_dir}/file_log", FILE_LOG_SCHEMA)

    def process_batch(files_df: DataFrame, batch_label: str) -> None:
        blocks_df = checkpoint(scan_workbooks(files_df))
        landing_table.append(explode_sheet_rows(blocks_df, "file_id"), batch_label)
        unreadable_table.append(
            select_file_entries(blocks_df).dropna(subset="refusal").drop("header"),
            batch_label,
        )
        file_log.append(build_file_log_entries(blocks_df), batch_label)

    uploads_df = read_stream(spark, data_dir, WORKBOOKS_TABLE, max_files_per_batch)
    process_available(uploads_df, job_dir, process_batch)
    source_format, path = locate_table(spark, data_dir, WORKBOOKS_TABLE)
    if source_format == "uploads":
        # The file source skips empty and hidden files, so process them as a separate batch.
        skipped_df = checkpoint(
            list_skipped_uploads(spark, path).join(file_log.read(), "file_id", "anti")
        )
        if not skipped_df.isEmpty():
            latest_version = file_log.newest()
            process_batch(
                skipped_df, f"skipped{latest_version.number if latest_version else 0}"
            )
    return file_log.read().drop("refusal", "header")
