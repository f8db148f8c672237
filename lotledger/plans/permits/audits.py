"""Data quality audits of the export, and of how cleaning and loading handle its problems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import is_in_year_range, parse_timestamp
from lotledger.functions.narrowing import force
from lotledger.functions.text import case_insensitive_columns
from lotledger.operators.constraints import (
    find_foreign_key_violations,
    find_primary_key_violations,
    find_unique_violations,
)
from lotledger.operators.dimensions import build_members
from lotledger.operators.joins import join_lookup
from lotledger.plans import job
from lotledger.plans.permits.cleaning import (
    FIRST_YEAR,
    read_export,
    read_updates,
    filter_recent_records,
    build_staged_permits,
    standardize_records,
    net_units_discrepancy,
)
from lotledger.plans.permits.export import UNIT_COUNTS
from lotledger.plans.permits.star import (
    DATES,
    DIMENSIONS,
    LOCATION,
    freeze_staging,
    labels,
    with_surrogate_keys,
)

# Maps each date column to its redundant year, quarter and year-quarter columns.
DERIVED_COLUMNS = {
    "issued_date": ("year_issued", "quarter_issued", "quarter_and_year_issued"),
    "final_date": ("year_finaled", "quarter_final", "quarter_and_year_final"),
}


@job
def unit_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export rows whose unit counts are ``missing`` or fail the ``arithmetic`` check."""
    difference = net_units_discrepancy()
    mismatches = read_export(spark, data_dir).filter(~difference.eqNullSafe(0))
    return mismatches.select(
        "objectid",
        "permit_number",
        *UNIT_COUNTS,
        F.when(difference.isNull(), "missing").otherwise("arithmetic").alias("problem"),
        difference.alias("difference"),
    )


@job
def cleaning_row_audit(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Report each export row's cleaning outcome (``fate``) and the objectid kept for its permit."""
    export = read_export(spark, data_dir).select(
        "objectid", "permit_number", "issued_date"
    )
    recent = filter_recent_records(export, first_year)
    latest_ids = recent.groupBy("permit_number").agg(
        F.max("objectid").alias("kept_objectid")
    )
    joined = join_lookup(export, latest_ids, ["permit_number"], null_safe=True)
    outcome = (
        F.when(F.isnull("issued_date"), "no_date")
        .when(F.isnull("issued"), "bad_date")
        .when(~is_in_year_range(F.col("issued"), first_year), f"before_{first_year}")
        .when(F.col("objectid") < F.col("kept_objectid"), "superseded")
        .otherwise("kept")
    )
    parsed = joined.withColumn("issued", parse_timestamp("issued_date"))
    return parsed.select(
        "objectid", "permit_number", outcome.alias("fate"), "kept_objectid"
    )


@job
def redundant_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entered years and quarters that do not match their date, with the expected value."""

    def build_check(column: str, expected: Column) -> Column:
        is_mismatch = expected.isNotNull() & ~F.col(column).eqNullSafe(expected)
        correction = F.when(is_mismatch, expected.cast("string"))
        return F.struct(
            F.lit(column).alias("column_name"), correction.alias("expected")
        )

    checks = []
    for date, columns in DERIVED_COLUMNS.items():
        year, quarter = F.year(date), F.quarter(date)
        checks += map(
            build_check, columns, (year, quarter, F.concat(year, F.lit("_"), quarter))
        )
    parsed_dates = {
        date: parse_timestamp(date).cast("date") for date in DERIVED_COLUMNS
    }
    export = read_export(spark, data_dir).withColumns(parsed_dates)
    return export.select("objectid", F.inline(F.array(*checks))).dropna(
        subset="expected"
    )


@job
def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations in the export: null or duplicate permit numbers."""
    return find_primary_key_violations(
        read_export(spark, data_dir),
        "permit_number",
        F.min("objectid").alias("first_objectid"),
        F.max("objectid").alias("last_objectid"),
    )


@job
def check_unique_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone pairs whose conflicting attributes violate the zoning dimension's unique key."""
    export = read_export(spark, data_dir)
    unique_key = ["zoning_primary_zone", "zoning_report_zone"]
    zoning_columns = [
        *unique_key,
        "zoning_category",
        "zoning_class",
        "zoning_all_zones",
    ]
    variants = export.groupBy(case_insensitive_columns(export, zoning_columns)).agg(
        F.count("*"), F.min("objectid")
    )
    conflicts = find_unique_violations(
        variants.toDF(*zoning_columns, "rows", "objectid"),
        unique_key,
        F.sum("rows"),
        F.min("objectid"),
    )
    return conflicts.toDF(*unique_key, "variant_count", "row_count", "first_objectid")


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foreign keys in incoming updates that have no parent row in the warehouse."""
    parents = _unpivot_natural_keys(
        build_staged_permits(spark, data_dir), as_stored=True
    )
    updates = standardize_records(read_updates(spark, data_dir))
    children = _unpivot_natural_keys(updates, "update_id", "permit_number")
    orphans = find_foreign_key_violations(children, parents, parents.columns)
    return orphans.select("update_id", "parent_table", "permit_number").distinct()


@job
def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses with multiple location rows, and the fan-out of joining on address.

    The joined row count is the product of two counts; the join itself is never executed.
    """
    permits = build_staged_permits(spark, data_dir).dropna(subset="project_address")
    locations = permits.groupBy(
        case_insensitive_columns(permits, LOCATION.attributes)
    ).count()
    by_address = locations.toDF(*LOCATION.attributes, "permits").groupBy(
        "project_address"
    )
    address_counts = by_address.agg(
        F.sum("permits").alias("permit_count"),
        F.count("*").alias("location_rows"),
        F.try_multiply(F.sum("permits"), F.count("*")).alias("joined_rows"),
        # Wrap in a struct so that a null neighborhood counts as a distinct value.
        F.count_distinct(F.struct("neighborhood")).alias("neighborhood_count"),
    )
    return address_counts.filter(F.col("location_rows") > 1)


@job
def neighborhood_relabelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the permits and new units reported under a neighborhood other than their own.

    Facts join to locations on address alone, so all permits at an address get one neighborhood.
    """
    location_dimension = LOCATION.shrunken()
    staged = freeze_staging(
        build_staged_permits(spark, data_dir), [location_dimension], dates=False
    )
    star = {LOCATION: build_members(staged, location_dimension)}
    facts = with_surrogate_keys(staged.filter(F.isnull("reject_reason")), star)
    # Pre-aggregate by location so that hot addresses do not skew the second join.
    totals = facts.groupBy(
        "location_id", F.lower("neighborhood").alias("own_neighborhood")
    ).agg(
        F.count("*").alias("permit_count"),
        F.sum("new_units_permitted").alias("new_units"),
    )
    labelled = totals.join(labels(star, LOCATION, ["neighborhood"]), "location_id")
    mismatches = labelled.filter(
        ~F.col("own_neighborhood").eqNullSafe(F.col("neighborhood"))
    )
    by_pair = mismatches.groupBy(
        "own_neighborhood", F.col("neighborhood").alias("reported_neighborhood")
    )
    return by_pair.agg(
        *(F.sum(name).alias(name) for name in ("permit_count", "new_units"))
    )


def _unpivot_natural_keys(
    records: DataFrame, *id_columns: str, as_stored: bool = False
) -> DataFrame:
    """Unpivot each record's five natural keys to a common schema, so one join checks them all."""
    keys = {DATES.name: [F.col(DATES.primary_key).cast("string")]}
    for dimension in DIMENSIONS:
        should_coerce = as_stored and dimension.lenient
        keys[dimension.name] = [
            (
                force(F.col(name), dimension.columns[name])
                if should_coerce
                else F.col(name)
            )
            for name in dimension.match_on
        ]
    key_structs = (
        F.struct(
            F.lit(table).alias("parent_table"),
            first.alias("first_part"),
            (rest[0] if rest else F.lit("")).alias("second_part"),
        )
        for table, (first, *rest) in keys.items()
    )
    return records.select(*id_columns, F.inline(F.array(*key_structs)))
