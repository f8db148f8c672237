"""Star schema loads using the write-audit-publish pattern."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.constraints import count_key_violations, find_unique_violations
from lotledger.operators.dimensions import Dimension, build_members
from lotledger.operators.joins import join_lookup
from lotledger.plans import job
from lotledger.plans.permits.cleaning import build_staged_permits
from lotledger.plans.permits.export import EXPORT_TABLE
from lotledger.plans.permits.staging import StagingTable
from lotledger.plans.permits.star import (
    DATES,
    DIMENSIONS,
    DWELLING_UNIT,
    FACTS,
    LOCATION,
    PERMIT_TYPE,
    TABLES,
    ZONING,
    Star,
    build_date_rows,
    build_fact_rows,
    freeze_staging,
    reject_reason,
    with_dimension_attributes,
)
from lotledger.session import run_concurrently, create_local_df
from lotledger.sources.catalog import drop_table
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.inputs import fingerprint_table
from lotledger.sources.stored import (
    AppendedTable,
    StoredTable,
    VersionedFolder,
    replace_table,
)
from lotledger.sources.typed import TypedTable

NAMESPACE = "permit_warehouse"
WAREHOUSE_FOLDER = "warehouse"
WORKING_STAR_FOLDER = "working_star"
REJECTS_TABLE = "fact_rejects"
WITHHELD_TABLE = "withheld_warehouse"

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """A load's output path and any validation failures that blocked publishing."""

    path: str
    failures: list[str]


def read_star(spark: SparkSession, path: str) -> Star:
    """Read the six star schema tables at ``path``."""
    return {spec: TypedTable(spark, path, spec).read() for spec in TABLES}


def warehouse_versions(spark: SparkSession, output_dir: str) -> VersionedFolder:
    """Return the versioned folder of warehouse loads in ``output_dir``."""
    return VersionedFolder(spark, f"{output_dir}/{WAREHOUSE_FOLDER}")


def get_appended_facts_table(spark: SparkSession, path: str) -> AppendedTable:
    """Return the table of facts appended to the immutable load at ``path``.

    Each fact embeds its date table row as ``dates``, unless the load already has one, so both are
    published atomically.
    """
    warehouse_path, _, load_name = path.rpartition("/")
    schema = FACTS.schema.add("dates", DATES.schema)
    return AppendedTable(spark, f"{warehouse_path}_appended/{load_name}", schema)


def open_load(spark: SparkSession, path: str) -> Star:
    """Read a load's six tables, including any facts appended since."""
    star = read_star(spark, path)
    appended_table = get_appended_facts_table(spark, path)
    if not appended_table.newest():
        return star
    appended_facts = appended_table.read()
    return star | {
        FACTS: star[FACTS].unionByName(appended_facts.drop("dates")),
        DATES: star[DATES].unionByName(
            appended_facts.dropna(subset="dates").select("dates.*")
        ),
    }


def open_warehouse(
    spark: SparkSession, output_dir: str, version_number: int | None = None
) -> Star:
    """Read a published version of the star schema in ``output_dir``, by default the latest."""
    loads = warehouse_versions(spark, output_dir)
    if version_number is None:
        return open_load(spark, loads.latest())
    for version in loads.versions():
        if version.number == version_number:
            return open_load(spark, version.path)
    raise FileNotFoundError(
        f"No load {version_number} has been published in {loads.path}"
    )


def write_star(staged: DataFrame, path: str) -> dict[Dimension, DataFrame]:
    """Write the six tables to ``path``, facts last, from materialized permits with reject reasons.

    Returns each dimension's members before rounding and truncation.
    """
    spark = staged.sparkSession
    tables = {spec: TypedTable(spark, path, spec) for spec in TABLES}

    def load_dimension(dimension: Dimension) -> DataFrame:
        members = build_members(staged, dimension)
        tables[dimension].append(dimension.typed(members))
        return members

    loaders = [partial(load_dimension, dimension) for dimension in DIMENSIONS]
    *members, _ = run_concurrently(
        spark, *loaders, lambda: tables[DATES].append(build_date_rows(staged))
    )
    tables[FACTS].append(
        build_fact_rows(staged, {spec: tables[spec].read() for spec in DIMENSIONS})
    )
    return dict(zip(DIMENSIONS, members))


def validate_star(star: Star, members: dict[Dimension, DataFrame]) -> list[str]:
    """Return a message per violated column type, primary key, unique or foreign key constraint."""
    violations = count_key_violations(star)
    for dimension, df in members.items():
        if not dimension.lenient:
            type_violations = F.sum(dimension.misfit_count())
            violations = violations.union(
                df.agg(F.lit(dimension.name), F.lit("column types"), type_violations)
            )
    failures = violations.filter(F.col("violations") > 0).collect()
    return sorted(
        f"{table}: {count} violations of {rule}" for table, rule, count in failures
    )


def load_warehouse(
    spark: SparkSession,
    output_dir: str,
    label: str | None,
    staged: Callable[[], DataFrame],
) -> LoadResult:
    """Load a new warehouse version from materialized permits with reject reasons.

    If validation passes, all six tables are published atomically. Otherwise readers still see the
    previous version, the draft is kept for inspection, and ``WITHHELD_TABLE`` records the failures.
    Rerunning with the latest label returns that load's result without calling ``staged``.
    """
    versions = warehouse_versions(spark, output_dir)
    failures_table = StoredTable(spark, f"{output_dir}/{WITHHELD_TABLE}")
    if versions.is_at(label):
        return LoadResult(versions.latest(), [])
    if failures_table.is_at(label):
        return LoadResult(*failures_table.read().first())
    draft_path = versions.draft(label)
    members = write_star(staged(), draft_path)
    load = LoadResult(draft_path, validate_star(read_star(spark, draft_path), members))
    if load.failures:
        log.warning(
            "The warehouse in %s is withheld. %s", draft_path, "; ".join(load.failures)
        )
        failures_table.replace(
            create_local_df(spark, [load], "path string, failures array<string>"), label
        )
    else:
        versions.publish(draft_path)
    return load


def load_export(spark: SparkSession, data_dir: str, output_dir: str) -> LoadResult:
    """Run :func:`load_warehouse` directly on the export, using its fingerprint as the label."""
    label = fingerprint_table(spark, data_dir, EXPORT_TABLE)
    staged = build_staged_permits(spark, data_dir)
    return load_warehouse(spark, output_dir, label, partial(freeze_staging, staged))


def register_in_catalog(spark: SparkSession, load: LoadResult, namespace: str) -> None:
    """Register a load's six typed tables in ``namespace``, unless it failed validation.

    The catalog updates one table at a time. The fact table is dropped first and registered last,
    so readers can't join it to another load's surrogate keys.
    """
    if not load.failures:
        drop_table(spark, f"{namespace}.{FACTS.name}")
        for spec in TABLES:
            TypedTable(spark, load.path, spec).declare(namespace)


def rejected_permits(staged: DataFrame) -> DataFrame:
    """Return the staged permits excluded from the fact table, with the ``reason``."""
    return staged.withColumn("reason", reject_reason()).dropna(subset="reason")


@job
def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
    from_staging: bool = False,
) -> DataFrame:
    """Build, validate and publish the star schema. Returns table row counts and publish status.

    Reads the export, or the staging table in ``data_dir`` if ``from_staging`` is set.
    """
    folder = resolve_output_folder(spark, output_dir)
    if from_staging:
        staged = StagingTable(spark, data_dir).permits()
        load = load_warehouse(spark, folder, None, partial(freeze_staging, staged))
    else:
        load = load_export(spark, data_dir, folder)
    register_in_catalog(spark, load, namespace)
    row_counts = (
        df.agg(F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count"))
        for spec, df in read_star(spark, load.path).items()
    )
    return reduce(DataFrame.unionByName, row_counts).withColumn(
        "published", F.lit(not load.failures)
    )


@job
def dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the location dimension, and store it if every row ``fits`` its column types."""
    members = build_members(build_staged_permits(spark, data_dir), LOCATION)
    _store_if_valid(members, LOCATION, output_dir)
    return members.select(
        *LOCATION.converted(), (LOCATION.misfit_count() == 0).alias("fits")
    )


@job
def dim_zoning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the zoning dimension, and store it if no string is too long and zone pairs are unique.

    ``has_conflict`` flags rows that share their primary and reported zone with another row.
    """
    members = build_members(build_staged_permits(spark, data_dir), ZONING)
    _store_if_valid(members, ZONING, output_dir)
    join_key = F.array(*map(F.lower, ZONING.unique)).alias("pair")
    conflicts = find_unique_violations(members, ZONING.unique).select(
        join_key, "row_count"
    )
    joined = join_lookup(members.select("*", join_key), conflicts, ["pair"])
    return joined.select(
        *ZONING.columns, F.isnotnull("row_count").alias("has_conflict")
    )


@job
def dim_permit_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the permit stage, type and source dimension, and store it if no string is too long."""
    members = build_members(build_staged_permits(spark, data_dir), PERMIT_TYPE)
    _store_if_valid(members, PERMIT_TYPE, output_dir)
    return PERMIT_TYPE.typed(members)


@job
def dim_dwelling_unit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the dwelling dimension, truncating long strings: ``Yes`` becomes ``Y``."""
    members = build_members(build_staged_permits(spark, data_dir), DWELLING_UNIT)
    _store_if_valid(members, DWELLING_UNIT, output_dir)
    return DWELLING_UNIT.typed(members)


@job
def permit_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date table, one row per permit, and publish it if no permit number is null."""
    table = VersionedFolder(
        spark, f"{resolve_output_folder(spark, output_dir)}/{DATES.name}"
    )
    draft_path = table.draft()
    build_date_rows(build_staged_permits(spark, data_dir)).write.parquet(draft_path)
    dates = spark.read.schema(DATES.schema).parquet(draft_path)
    if dates.filter(F.isnull(DATES.primary_key)).isEmpty():
        table.publish(draft_path)
    else:
        log.warning("%s is withheld: a permit has no number", DATES.name)
    return dates


@job
def fact_permits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the fact table and the tables it references, without validation.

    Returns the facts with one attribute from each dimension, looked up by surrogate key.
    """
    versions = VersionedFolder(
        spark, f"{resolve_output_folder(spark, output_dir)}/{WORKING_STAR_FOLDER}"
    )
    draft_path = versions.draft()
    write_star(freeze_staging(build_staged_permits(spark, data_dir)), draft_path)
    versions.publish(draft_path)
    star = read_star(spark, draft_path)
    attributes = [
        "neighborhood",
        "zoning_classification",
        "dwelling_unit_type",
        "permit_stage",
    ]
    return with_dimension_attributes(star[FACTS], star, attributes)


@job
def fact_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cleaned permits excluded from the fact table and its downstream reports."""
    rejects = rejected_permits(build_staged_permits(spark, data_dir))
    report = rejects.select(
        "objectid", "permit_number", "reason", "new_units_permitted"
    )
    return replace_table(
        report, f"{resolve_output_folder(spark, output_dir)}/{REJECTS_TABLE}"
    )


def _store_if_valid(
    members: DataFrame, dimension: Dimension, output_dir: str | None
) -> None:
    if not dimension.lenient and members.filter(dimension.misfit_count() > 0).count():
        log.warning("%s is withheld: a value doesn't fit its column", dimension.name)
    elif (
        dimension.unique
        and not find_unique_violations(members, dimension.unique).isEmpty()
    ):
        log.warning("%s is withheld: its unique key is repeated", dimension.name)
    else:
        folder = resolve_output_folder(members.sparkSession, output_dir)
        replace_table(dimension.typed(members), f"{folder}/{dimension.name}")
