"""Publish the warehouse and its reports from the persisted staging table.

A strict load publishes nothing if any permit fails validation. These jobs quarantine invalid
permits instead, so the valid ones are always published. Each step labels its output with the
staging version that it read, so an interrupted run resumes where it left off.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import case_insensitive_columns
from lotledger.operators.joins import join_lookup
from lotledger.plans import job
from lotledger.plans.permits.export import UNIT_COUNTS
from lotledger.plans.permits.reports import (
    MONTHLY_REPORT,
    export_monthly_counts,
    write_star_reports,
)
from lotledger.plans.permits.staging import StagingTable
from lotledger.plans.permits.star import (
    DATES,
    DIMENSIONS,
    FACTS,
    ZONING,
    Star,
    freeze_staging,
    with_dimension_attributes,
)
from lotledger.plans.permits.warehouse import (
    NAMESPACE,
    LoadResult,
    load_warehouse,
    open_load,
    open_warehouse,
    register_in_catalog,
    warehouse_versions,
)
from lotledger.plans.permits.workbooks import stage_workbooks
from lotledger.session import run_concurrently
from lotledger.sources.folders import materialize, resolve_output_folder
from lotledger.sources.stored import StoredTable

QUARANTINE_TABLE = "held_back_permits"

# The combined columns of the five reports, and a mapping from report-specific names to them.
REPORT_COLUMNS = (
    "neighborhood",
    "zoning_classification",
    "dwelling_unit_type",
    "year_month",
    "new_units",
    "demolished_units",
    "permits",
    "rank_by_type",
)
REPORT_TOTALS = {
    "total_new_units": "new_units",
    "total_units": "new_units",
    "total_demolitions": "demolished_units",
    "total_permits": "permits",
    "permit_count": "permits",
}
COMPARED_ATTRIBUTES = (
    "project_address",
    "neighborhood",
    "zoning_primary_zone",
    "zoning_reported_zone",
    "zoning_classification",
    "dwelling_unit_type",
    "dwelling_unit_type_code",
    "permit_stage",
    "type_of_permit",
)


def with_quarantine_reason(staged: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the warehouse check a permit would fail, or null if valid.

    The reason is ``null_key``, ``misfit`` (a value doesn't fit its column type), or
    ``zoning_conflict`` (the zoning is not strictly the most frequent for its zone pair).
    """
    violation_count = sum(
        dim.misfit_count(dim.attributes) for dim in DIMENSIONS if not dim.lenient
    )
    reason = F.when(F.isnull("permit_number"), "null_key").when(
        violation_count > 0, "misfit"
    )
    zone_pair = F.array(case_insensitive_columns(staged, ZONING.unique)).alias("_pair")
    zoning = F.array(case_insensitive_columns(staged, ZONING.attributes)).alias(
        "_zoning"
    )
    valid_df = staged.filter(reason.isNull()).dropna(subset=list(ZONING.unique))
    # These break ties in opposite directions, so they agree only if the mode is unique.
    max_mode = F.max(F.struct("count", "_zoning"))["_zoning"]
    min_mode = F.min(F.struct(-F.col("count"), "_zoning"))["_zoning"]
    by_pair = valid_df.groupBy(zone_pair, zoning).count().groupBy("_pair")
    conflicts_df = by_pair.agg(
        F.count("*").alias("_zonings"),
        F.when(min_mode == max_mode, min_mode).alias("_winner"),
    )
    conflicts_df = materialize(conflicts_df.filter(F.col("_zonings") > 1))
    joined_df = join_lookup(staged.select("*", zone_pair), conflicts_df, ["_pair"])
    has_conflict = F.isnotnull("_zonings") & ~zoning.eqNullSafe(F.col("_winner"))
    return joined_df.select(
        *staged.columns, reason.when(has_conflict, "zoning_conflict").alias("reason")
    )


def publish_staging(spark: SparkSession, output_dir: str) -> LoadResult:
    """Publish the warehouse from the staging table and write invalid permits to quarantine."""
    staging = StagingTable(spark, output_dir)
    versions = warehouse_versions(spark, output_dir)
    staged_df = staging.permits()
    label = _label_from_staging(staging)
    if versions.is_at(label):
        return LoadResult(versions.latest(), [])
    flagged_df = with_quarantine_reason(staged_df)
    quarantine_table = StoredTable(spark, f"{output_dir}/{QUARANTINE_TABLE}")
    valid_df, _ = run_concurrently(
        spark,
        partial(freeze_staging, flagged_df.filter(F.isnull("reason"))),
        partial(quarantine_table.replace, flagged_df.dropna(subset="reason"), label),
    )
    load = load_warehouse(spark, output_dir, label, lambda: valid_df)
    if load.failures:
        raise RuntimeError(
            f"The warehouse fails its checks: {'; '.join(load.failures)}"
        )
    return load


def publish_with_reports(
    spark: SparkSession, output_dir: str, namespace: str
) -> dict[str, DataFrame]:
    """Run :func:`publish_staging`, register the catalog tables and write the four reports."""
    load = publish_staging(spark, output_dir)
    register_in_catalog(spark, load, namespace)
    label = warehouse_versions(spark, output_dir).newest().label
    return write_star_reports(open_load(spark, load.path), output_dir, label)


def find_changed_facts(old_star: Star, new_star: Star) -> DataFrame:
    """Diff the facts of two star schemas, resolving each one's keys against its own dimensions."""
    compared_columns = sorted(["issued_date", *COMPARED_ATTRIBUTES, *UNIT_COUNTS])

    def denormalize(star: Star, alias: str) -> DataFrame:
        facts_df = with_dimension_attributes(
            star[FACTS], star, COMPARED_ATTRIBUTES
        ).join(star[DATES], "permit_number")
        return facts_df.select("permit_number", F.struct(compared_columns).alias(alias))

    joined_df = denormalize(old_star, "old").join(
        denormalize(new_star, "new"), "permit_number", "full"
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in compared_columns
    )
    deltas = {
        name: F.zeroifnull(after[name]).cast("bigint") - F.zeroifnull(before[name])
        for name in UNIT_COUNTS
    }
    return joined_df.filter(~before.eqNullSafe(after)).select(
        "permit_number",
        change_type.alias("change"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        *(
            delta.alias(name.replace("permitted", "delta"))
            for name, delta in deltas.items()
        ),
    )


@job
def warehouse_from_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_workbooks: bool = True,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Load the uploaded workbooks into staging, then publish the warehouse and its reports.

    If ``from_workbooks`` is false, the existing staging table in ``output_dir`` (or ``data_dir``
    if that is unset) is loaded as is. Returns the load outcome of each staged permit.
    """
    folder = resolve_output_folder(
        spark, output_dir or (None if from_workbooks else data_dir)
    )
    if from_workbooks:
        stage_workbooks(spark, data_dir, folder)
    publish_with_reports(spark, folder, namespace)

    star = open_warehouse(spark, folder)
    attributes = [
        "neighborhood",
        "zoning_classification",
        "dwelling_unit_type",
        "permit_stage",
    ]
    loaded_df = star[DATES].join(
        with_dimension_attributes(star[FACTS], star, attributes),
        "permit_number",
        "left",
    )
    outcome = (
        F.when(F.isnull("location_id"), "no_fact").otherwise("fact").alias("outcome")
    )
    loaded_df = loaded_df.select(
        "permit_number", outcome, "issued_date", *attributes, "net_units_permitted"
    )
    quarantined_df = StoredTable(spark, f"{folder}/{QUARANTINE_TABLE}").read()
    quarantined_df = quarantined_df.select(
        "permit_number", F.col("reason").alias("outcome")
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


@job
def permit_update_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Upsert the updates into staging, then republish the warehouse and all five reports.

    An export that isn't loaded yet is staged and published first. Returns the union of all reports.
    The warehouse is fully reloaded, since one update can change any other permit's dimension
    attributes or cause it to be quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    staging = StagingTable(spark, folder)
    staging.load_export(data_dir)
    publish_staging(spark, folder)
    staging.merge_updates(data_dir)
    reports, monthly_df = run_concurrently(
        spark,
        partial(publish_with_reports, spark, folder, namespace),
        partial(
            export_monthly_counts,
            staging.permits(),
            folder,
            _label_from_staging(staging),
        ),
    )
    report_dfs = (
        df.withColumnsRenamed(REPORT_TOTALS).withColumn("report", F.lit(name))
        for name, df in {**reports, MONTHLY_REPORT: monthly_df}.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined_df.select("report", *REPORT_COLUMNS)


@job
def warehouse_version_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: tuple[int, int] | None = None,
) -> DataFrame:
    """List the facts that were added, removed or changed between two published loads.

    ``loads`` gives two version numbers of the warehouse published in ``data_dir``. If omitted,
    the export is published with and without its updates, in isolation from any live warehouse.
    """
    if loads:
        return find_changed_facts(
            *(open_warehouse(spark, data_dir, version) for version in loads)
        )
    folder = f"{resolve_output_folder(spark, output_dir)}/compared_loads"
    staging = StagingTable(spark, folder)
    staging.load_export(data_dir, again=True)
    old_load = publish_staging(spark, folder)
    staging.merge_updates(data_dir)
    new_load = publish_staging(spark, folder)
    return find_changed_facts(
        open_load(spark, old_load.path), open_load(spark, new_load.path)
    )


def _label_from_staging(staging: StagingTable) -> str:
    version = staging.newest()
    return f"{version.label}-staging{version.number}"
