"""Streaming jobs that incrementally maintain tables from permit updates.

A permit's current state is the update with the highest ID among those passing the recency filter.
There is no watermark: late updates are always compared with the stored record. Each micro-batch
writes only the permits it changes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.functions.dates import year_month
from lotledger.operators.constraints import TableSpec
from lotledger.plans import job
from lotledger.plans.permits.cleaning import (
    filter_recent_records,
    select_staging_columns,
    standardize_records,
)
from lotledger.plans.permits.export import STAGING_TABLE, UNIT_COUNTS, UPDATES_TABLE
from lotledger.plans.permits.star import (
    DATE_SOURCE_COLUMNS,
    DATES,
    DIMENSIONS,
    FACTS,
    Star,
    build_date_rows,
    prune_dimensions,
    with_dimension_attributes,
    with_reject_reason,
    with_surrogate_keys,
)
from lotledger.plans.permits.updates import AppendOnlyDimension
from lotledger.session import run_concurrently
from lotledger.sources.folders import materialize, resolve_output_folder
from lotledger.sources.stored import KeyedTable, StoredTable
from lotledger.streaming.runner import (
    MAX_FILES_PER_BATCH,
    process_available,
    read_stream,
)

MONTHLY_SCHEMA = "year_month string, permit_count bigint, new_units bigint"


class StreamingWarehouse:
    """A star schema loaded from updates: dimensions are append-only, facts and dates are upserted."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.dimensions = [
            AppendOnlyDimension(spark, warehouse_dir, dimension)
            for dimension in DIMENSIONS
        ]
        self.dates = _permit_keyed_table(
            spark, f"{warehouse_dir}/{DATES.name}", _schema_with_update_id(DATES)
        )
        # An incomplete update is stored with a reject reason, as a tombstone for the earlier fact.
        fact_schema = _schema_with_update_id(FACTS).add("reject_reason", "string")
        self.facts = _permit_keyed_table(
            spark, f"{warehouse_dir}/{FACTS.name}", fact_schema
        )

    def star(self) -> Star:
        """Return the current state of all six tables for reporting, excluding rejected facts."""
        facts_df = (
            self.facts.read().filter(F.isnull("reject_reason")).drop("reject_reason")
        )
        return {**self._members(), DATES: self.dates.read(), FACTS: facts_df}

    def load(self, updates_df: DataFrame, batch_label: str) -> None:
        """Load a batch of typed updates into the star schema.

        The date table drives change detection and is written last, so a partially written batch
        detects the same changes when it is retried.
        """
        attributes = [name for dimension in DIMENSIONS for name in dimension.attributes]
        valid_key_df = updates_df.dropna(subset="permit_number")
        source_df = valid_key_df.select(
            "update_id", *DATE_SOURCE_COLUMNS, *attributes, *UNIT_COUNTS
        )
        changes_df = materialize(
            with_reject_reason(self.dates.changes(source_df).drop("previous"))
        )

        def load_dimension(table: AppendOnlyDimension) -> None:
            table.extend(
                table.dimension.typed(changes_df.select(table.dimension.attributes))
            )

        run_concurrently(
            self.spark, *(partial(load_dimension, table) for table in self.dimensions)
        )
        facts_df = with_surrogate_keys(
            changes_df, prune_dimensions(changes_df, self._members())
        )
        self.facts.apply(facts_df.select(self.facts.schema.names), batch_label)
        self.dates.apply(build_date_rows(changes_df, "update_id"), batch_label)

    def _members(self) -> Star:
        return {table.dimension: table.read() for table in self.dimensions}


def stream_updates(
    spark: SparkSession, data_dir: str, max_files_per_batch: int
) -> DataFrame:
    """Read permit updates as a stream, filter to recent records and standardize their types."""
    updates_df = read_stream(spark, data_dir, UPDATES_TABLE, max_files_per_batch)
    return standardize_records(filter_recent_records(updates_df))


@job
def stream_staging_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Upsert updates into a staging table and return the latest record for each permit.

    Fractional values in integer columns become null so that one bad record can't block the stream.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_staging"
    updates_df = stream_updates(spark, data_dir, max_files_per_batch)
    cleaned_df = select_staging_columns(updates_df, "update_id", "changed_at")
    staging_table = _permit_keyed_table(
        spark, f"{job_dir}/{STAGING_TABLE}", cleaned_df.schema
    )
    process_available(cleaned_df, job_dir, staging_table.upsert)
    return staging_table.read().select(
        "permit_number",
        "update_id",
        "changed_at",
        "permit_stage",
        "project_address",
        "permit_issued_date",
        "new_units_permitted",
        "unit_mismatch",
    )


@job
def stream_monthly_permit_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update permit and new unit counts by issue month.

    A changed permit is retracted from its previous month and added to its new one, so the counts
    never need a full recompute.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_monthly_counts"
    updates_df = stream_updates(spark, data_dir, max_files_per_batch).select(
        "permit_number",
        "update_id",
        year_month(F.col("permit_issued_date")).alias("year_month"),
        F.zeroifnull("new_units_permitted").cast("bigint").alias("new_units"),
    )
    state_table = _permit_keyed_table(
        spark, f"{job_dir}/counted_permits", updates_df.schema
    )
    counts_table = StoredTable(
        spark, f"{job_dir}/monthly_permit_counts", MONTHLY_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        changes_df = materialize(
            state_table.changes(batch_df, previous=["year_month", "new_units"])
        )
        additions_df = changes_df.select("year_month", F.lit(1), "new_units")
        previous_df = changes_df.dropna(subset="previous").select("previous.*")
        retractions_df = previous_df.select(
            "year_month", F.lit(-1), -F.col("new_units")
        )
        by_month = (
            counts_table.read()
            .union(additions_df)
            .union(retractions_df)
            .groupBy("year_month")
        )
        totals_df = by_month.agg(
            *(F.sum(name).alias(name) for name in ("permit_count", "new_units"))
        )
        # Write order matters: a batch that fails between the writes is still counted once on retry.
        counts_table.replace(totals_df.filter(F.col("permit_count") > 0), batch_label)
        state_table.apply(changes_df, batch_label)

    process_available(updates_df, job_dir, process_batch)
    return counts_table.read()


@job
def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Load updates into a star schema and return its facts with one attribute per dimension."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_warehouse"
    warehouse = StreamingWarehouse(spark, job_dir)
    process_available(
        stream_updates(spark, data_dir, max_files_per_batch), job_dir, warehouse.load
    )
    star = warehouse.star()
    attributes = [
        "project_address",
        "zoning_primary_zone",
        "dwelling_unit_type",
        "permit_stage",
    ]
    dimension_keys = [dimension.primary_key for dimension in DIMENSIONS]
    facts_df = with_dimension_attributes(star[FACTS], star, attributes).select(
        "permit_number",
        "update_id",
        *dimension_keys,
        *attributes,
        "net_units_permitted",
    )
    return facts_df.withColumnRenamed("dwelling_unit_type", "type_of_dwelling_unit")


def _permit_keyed_table(
    spark: SparkSession, path: str, schema: StructType
) -> KeyedTable:
    return KeyedTable(spark, path, schema, ["permit_number"], "update_id")


def _schema_with_update_id(spec: TableSpec) -> StructType:
    return spec.schema.add("update_id", "long")
