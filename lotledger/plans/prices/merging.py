"""Incremental upserts of overlapping downloads into a single monthly price series."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import name_key
from lotledger.plans import job
from lotledger.plans.prices.series import (
    REGION_COLUMN,
    WORKBOOKS_TABLE,
    unpivot_sheets,
    scan_price_workbooks,
)
from lotledger.session import create_empty_df
from lotledger.sources.folders import checkpoint, resolve_output_folder
from lotledger.sources.inputs import read_table
from lotledger.sources.stored import KeyedTable
from lotledger.sources.workbook_reader import select_file_entries

SERIES_KEY = (REGION_COLUMN, "price_month")
# An observation's source cell. Deduplication keeps the last observation in this sort order.
LINEAGE_COLUMNS = ("file_id", "sheet_row", "column_no")
SERIES_SCHEMA = """
    region string, price_month date, file_id bigint, sheet_row int, column_no int,
    price double, observation_count bigint
"""
FILE_LOG_SCHEMA = "file_id bigint, file_name string, refusal string"


class PriceSeries:
    """A stored price series and the log of files merged into it.

    Each load writes the updated log under a unique label, then commits the series with that label.
    Only the log referenced by the series is read, so a load that fails between the two writes
    commits nothing and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log_folder = f"{folder}/merged_price_files"
        # Every new observation increments the count, so it serves as the row version.
        self.table = KeyedTable(
            spark,
            f"{folder}/price_series",
            SERIES_SCHEMA,
            SERIES_KEY,
            "observation_count",
        )

    def file_log(self) -> DataFrame:
        """Return all files processed so far. ``refusal`` holds the reject reason, if any."""
        if not (latest_version := self.table.newest()):
            return create_empty_df(self.spark, FILE_LOG_SCHEMA)
        reader = self.spark.read.schema(FILE_LOG_SCHEMA)
        return reader.parquet(f"{self.log_folder}/{latest_version.label}")

    def merge(self, files: DataFrame) -> None:
        """Merge unprocessed files. The result is independent of load order and batching."""
        label = uuid.uuid4().hex
        processed_files = self.file_log()
        blocks = checkpoint(
            scan_price_workbooks(files.join(processed_files, "file_id", "left_anti"))
        )
        updated_log = processed_files.union(
            select_file_entries(blocks).select(processed_files.columns)
        )
        updated_log.hint("rebalance").write.parquet(f"{self.log_folder}/{label}")
        incoming = extract_price_observations(blocks.filter(F.isnull("refusal")))
        self.table.apply(
            get_latest_prices(incoming.unionByName(self.table.matching(incoming))),
            label,
        )


def extract_price_observations(blocks: DataFrame) -> DataFrame:
    """Return a series row for each numeric cell that has a region and a month."""
    cells = unpivot_sheets(blocks).select(
        name_key(REGION_COLUMN).alias(REGION_COLUMN),
        F.trunc(F.col("price_date").cast("date"), "month").alias("price_month"),
        *LINEAGE_COLUMNS,
        "price",
        F.lit(1).cast("bigint").alias("observation_count"),
    )
    return cells.dropna()


def get_latest_prices(series: DataFrame) -> DataFrame:
    """Return the latest record per region and month, with the total observation count."""
    aggregated = series.groupBy(*SERIES_KEY).agg(
        F.max(F.struct(*LINEAGE_COLUMNS, "price")).alias("last"),
        F.sum("observation_count").alias("observation_count"),
    )
    return aggregated.select(*SERIES_KEY, "last.*", "observation_count")


@job
def price_series_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the downloaded workbooks into the stored monthly series, keeping the latest price.

    Files are merged in upload order as ``loads`` batches, each committed independently.
    """
    series = PriceSeries(spark, resolve_output_folder(spark, output_dir))
    pending_files = read_table(spark, data_dir, WORKBOOKS_TABLE)
    quantiles = [batch / loads for batch in range(1, loads + 1)]
    upper_bounds = (
        pending_files.agg(F.percentile_approx("file_id", quantiles)).first()[0] or []
    )
    for upper_bound in upper_bounds[:-1]:
        series.merge(pending_files.filter(F.col("file_id") <= upper_bound))
        pending_files = pending_files.filter(F.col("file_id") > upper_bound)
    series.merge(pending_files)
    return series.table.read().select(
        *SERIES_KEY, "price", "file_id", "observation_count"
    )


@job
def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions and months with conflicting prices, along with the first and last price."""
    blocks = scan_price_workbooks(read_table(spark, data_dir, WORKBOOKS_TABLE))
    observation = F.struct(*LINEAGE_COLUMNS, "price")
    by_region_month = extract_price_observations(
        blocks.filter(F.isnull("refusal"))
    ).groupBy(*SERIES_KEY)
    price_stats = by_region_month.agg(
        F.count("*").alias("observation_count"),
        F.min(observation)["price"].alias("first_price"),
        F.max(observation)["price"].alias("last_price"),
        (F.max("price") - F.min("price")).alias("price_spread"),
    )
    return price_stats.filter(F.col("price_spread") > 0)
