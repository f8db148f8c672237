"""Incremental loads of permit updates into stored tables.

Each job first loads its table from the export, unless ``output_dir`` already has it for that
export. The jobs are idempotent. Stored tables are prefiltered by the update keys before any join,
so a small batch shuffles and writes little data.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, VarcharType

from lotledger.operators.dimensions import Dimension, build_new_members
from lotledger.operators.joins import prefilter_by_keys
from lotledger.operators.ranking import keep_first
from lotledger.plans import job
from lotledger.plans.permits.cleaning import (
    read_updates,
    filter_recent_records,
    build_staged_permits,
    standardize_records,
)
from lotledger.plans.permits.export import UNIT_COUNTS
from lotledger.plans.permits.staging import (
    StagingTable,
    label_with_updates,
    get_new_export_fingerprint,
)
from lotledger.plans.permits.star import (
    DATE_SOURCE_COLUMNS,
    DATES,
    DIMENSIONS,
    FACTS,
    LOCATION,
    build_date_rows,
    prune_dimensions,
    with_reject_reason,
    with_surrogate_keys,
)
from lotledger.plans.permits.warehouse import (
    get_appended_facts_table,
    load_export,
    open_load,
    warehouse_versions,
)
from lotledger.sources.folders import materialize, resolve_output_folder
from lotledger.sources.stored import AppendedTable

# An append-only dimension must match its existing members, so values aren't rounded or truncated.
EXACT_LOCATION = replace(
    LOCATION,
    name="exact_location_dim",
    columns=dict(LOCATION.columns)
    | {
        name: (
            StringType()
            if isinstance(LOCATION.columns[name], VarcharType)
            else DoubleType()
        )
        for name in LOCATION.attributes
    },
)


class AppendOnlyDimension(AppendedTable):
    """An append-only dimension table with stable surrogate keys."""

    def __init__(self, spark: SparkSession, folder: str, dimension: Dimension):
        super().__init__(spark, f"{folder}/{dimension.name}", dimension.schema)
        self.dimension = dimension

    def extend(self, df: DataFrame, label: str | None = None) -> None:
        """Append the members in ``df`` that aren't stored yet."""
        self.append(build_new_members(df, self.read(), self.dimension), label)


def append_facts(updates: DataFrame, star_path: str) -> DataFrame:
    """Append typed updates to a stored fact table, skipping invalid and duplicate rows.

    Returns each update's ``outcome``: ``incomplete`` if a key is missing, ``no_parent`` if a
    dimension lookup fails, ``duplicate`` if its permit is already stored or in an earlier update,
    and otherwise ``inserted``. Existing facts and dimensions are not modified.
    """
    spark = updates.sparkSession
    star = open_load(spark, star_path)
    natural_keys = [name for dimension in DIMENSIONS for name in dimension.match_on]
    surrogate_keys = [dimension.primary_key for dimension in DIMENSIONS]
    incoming = updates.select(
        "update_id", *DATE_SOURCE_COLUMNS, *natural_keys, *UNIT_COUNTS
    ).distinct()
    skip_reason = F.when(F.isnotnull("reject_reason"), "incomplete").when(
        F.size(F.array_compact(F.array(surrogate_keys))) < len(surrogate_keys),
        "no_parent",
    )
    keyed = with_surrogate_keys(
        with_reject_reason(incoming), prune_dimensions(incoming, star)
    )
    validated = materialize(
        keyed.withColumn("refusal", skip_reason).drop(*natural_keys)
    )

    deduplicated = keep_first(
        validated.filter(F.isnull("refusal")), ["permit_number"], ["update_id"]
    )
    facts, dates = (
        prefilter_by_keys(star[spec], validated, ["permit_number"])
        for spec in (FACTS, DATES)
    )
    existing_date_keys = dates.select("permit_number", F.lit(True).alias("is_dated"))
    new_permits = deduplicated.join(facts, "permit_number", "left_anti")
    inserts = materialize(new_permits.join(existing_date_keys, "permit_number", "left"))
    new_dates = F.when(F.isnull("is_dated"), F.struct(*DATES.columns)).alias("dates")
    new_facts = build_date_rows(inserts, *surrogate_keys, *UNIT_COUNTS, "is_dated")
    get_appended_facts_table(spark, star_path).append(
        new_facts.select(*FACTS.columns, new_dates)
    )

    accepted = inserts.select("update_id", F.lit("inserted").alias("accepted"))
    outcome = F.coalesce("refusal", "accepted", F.lit("duplicate")).alias("outcome")
    return validated.join(accepted, "update_id", "left").select(
        "update_id", "permit_number", outcome
    )


@job
def staging_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert cleaned updates into the staging table, keeping the highest update id per permit.

    Returns every permit with its latest action: ``kept``, ``updated`` or ``inserted``.
    """
    staging = StagingTable(spark, resolve_output_folder(spark, output_dir))
    staging.load_export(data_dir)
    staging.merge_updates(data_dir)
    return staging.read().select(
        "permit_number",
        F.coalesce("action", F.lit("kept")).alias("action"),
        "update_id",
        "permit_stage",
        "project_address",
        "permit_issued_date",
        "new_units_permitted",
        "unit_mismatch",
    )


@job
def dim_location_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new locations from the updates to the dimension, continuing its id sequence.

    Returns the full dimension, with ``is_new`` flagging the rows added by this run.
    """
    table = AppendOnlyDimension(
        spark, resolve_output_folder(spark, output_dir), EXACT_LOCATION
    )
    if label := get_new_export_fingerprint(table, data_dir):
        table.extend(build_staged_permits(spark, data_dir), label)
    existing_count = table.read().count()
    updates = standardize_records(filter_recent_records(read_updates(spark, data_dir)))
    table.extend(updates, label_with_updates(table, data_dir))
    return table.read().select(
        "location_id",
        (F.col("location_id") > existing_count).alias("is_new"),
        F.lower("project_address").alias("project_address"),
        F.lower("neighborhood").alias("neighborhood"),
        "longitude",
        "latitude",
    )


@job
def fact_append_ignore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append recent updates to the warehouse's fact table, and report why any were skipped.

    If the export's load fails validation, they are appended to its draft, which no report reads.
    """
    folder = resolve_output_folder(spark, output_dir)
    versions = warehouse_versions(spark, folder)
    is_loaded = not get_new_export_fingerprint(versions, data_dir)
    path = versions.latest() if is_loaded else load_export(spark, data_dir, folder).path
    return append_facts(
        standardize_records(filter_recent_records(read_updates(spark, data_dir))), path
    )
