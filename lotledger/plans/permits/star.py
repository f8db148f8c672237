"""The permit star schema: four dimensions, a date table, and one fact per permit."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, VarcharType

from lotledger.functions.narrowing import misfit
from lotledger.operators.constraints import TableSpec
from lotledger.operators.dimensions import (
    Dimension,
    attach_key,
    build_members,
    prefilter_members,
)
from lotledger.operators.joins import join_lookup
from lotledger.plans.permits.export import UNIT_COUNTS
from lotledger.session import run_concurrently
from lotledger.sources.folders import materialize

LOCATION = Dimension(
    "location_dim",
    {
        "location_id": LongType(),
        "project_address": VarcharType(255),
        "neighborhood": VarcharType(100),
        "community_reporting_area": VarcharType(100),
        "community_reporting_area_number": DecimalType(5, 2),
        "council_district": IntegerType(),
        "urban_village_name": VarcharType(100),
        "urban_village_type": VarcharType(100),
        "longitude": DecimalType(10, 7),
        "latitude": DecimalType(10, 7),
    },
    primary_key="location_id",
    match_on=("project_address",),
    prefer=("neighborhood",),
    grows=True,
)
ZONING = Dimension(
    "zoning_dim",
    {
        "zoning_id": LongType(),
        "zoning_primary_zone": VarcharType(50),
        "zoning_category": VarcharType(50),
        "zoning_classification": VarcharType(50),
        "zoning_all_zones": VarcharType(100),
        "zoning_reported_zone": VarcharType(50),
    },
    primary_key="zoning_id",
    unique=("zoning_primary_zone", "zoning_reported_zone"),
    match_on=("zoning_primary_zone", "zoning_reported_zone"),
    prefer=("zoning_classification",),
)
DWELLING_UNIT = Dimension(
    "dwelling_unit_dim",
    {
        "dwelling_unit_id": LongType(),
        "dwelling_unit_type": VarcharType(100),
        "dwelling_unit_type_code": VarcharType(50),
        "condo_parcel_or_plat": VarcharType(1),
    },
    primary_key="dwelling_unit_id",
    match_on=("dwelling_unit_type", "dwelling_unit_type_code"),
    lenient=True,
)
PERMIT_TYPE = Dimension(
    "permit_type_dim",
    {
        "permit_type_id": LongType(),
        "permit_stage": VarcharType(50),
        "type_of_permit": VarcharType(100),
        "source": VarcharType(50),
    },
    primary_key="permit_type_id",
    match_on=("permit_stage", "type_of_permit"),
)
DIMENSIONS = (LOCATION, ZONING, DWELLING_UNIT, PERMIT_TYPE)

DATES = TableSpec(
    "permit_dates",
    {
        "permit_number": LongType(),
        "application_date": DateType(),
        "issued_date": DateType(),
        "final_date": DateType(),
        "issued_quarter": IntegerType(),
        "final_quarter": IntegerType(),
    },
    primary_key="permit_number",
)
# The staging columns that populate the date table, in target column order.
DATE_SOURCE_COLUMNS = (
    "permit_number",
    "application_date",
    "permit_issued_date",
    "permit_final_date",
    "quarter_issued",
    "quarter_final",
)

FACTS = TableSpec(
    "fact_permits",
    {
        "permit_number": LongType(),
        **{dimension.primary_key: LongType() for dimension in DIMENSIONS},
        **{name: IntegerType() for name in UNIT_COUNTS},
    },
    primary_key="permit_number",
    parents=(DATES, *DIMENSIONS),
)
TABLES = (*DIMENSIONS, DATES, FACTS)

Star = Mapping[TableSpec, DataFrame]


def reject_reason() -> Column:
    """Return the first invalid join key that excludes a permit from the fact table, or null.

    Null keys never match, and neither do values that a lenient dimension truncated.
    """
    reason = F.when(F.isnull("permit_number"), "permit_number")
    for dimension in DIMENSIONS:
        for name in dimension.match_on:
            is_unmatched = F.isnull(name)
            if dimension.lenient:
                is_unmatched |= misfit(F.col(name), dimension.columns[name])
            reason = reason.when(is_unmatched, dimension.name.removesuffix("_dim"))
    return reason


def with_reject_reason(staged: DataFrame) -> DataFrame:
    """Add the ``reject_reason`` column required to load staged permits into the star schema."""
    return staged.withColumn("reject_reason", reject_reason())


def freeze_staging(
    staged: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS, dates: bool = True
) -> DataFrame:
    """Materialize the staging columns needed to load the given tables, to avoid recomputation."""
    columns = [name for dimension in dimensions for name in dimension.attributes]
    columns += DATE_SOURCE_COLUMNS if dates else ["permit_number"]
    return materialize(
        with_reject_reason(staged).select(*columns, *UNIT_COUNTS, "reject_reason")
    )


def build_date_rows(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one date table row per staged permit. Quarters are copied from the source as is."""
    renamed_df = staged.select(*DATE_SOURCE_COLUMNS, *extra_columns).toDF(
        *DATES.columns, *extra_columns
    )
    return renamed_df.select(*DATES.converted(), *extra_columns)


def with_surrogate_keys(df: DataFrame, star: Star) -> DataFrame:
    """Add the surrogate key of each dimension in ``star``, or null where no member matches."""
    keyed_df = df
    for dimension in DIMENSIONS:
        if dimension in star and dimension.primary_key not in df.columns:
            keyed_df = attach_key(keyed_df, star[dimension], dimension, origin=df)
    return keyed_df


def prune_dimensions(batch_df: DataFrame, star: Star) -> Star:
    """Filter each dimension to the members that a small batch of permits can match."""
    return {dim: prefilter_members(batch_df, star[dim], dim) for dim in DIMENSIONS}


def build_fact_rows(staged: DataFrame, star: Star) -> DataFrame:
    """Build fact rows with surrogate keys for the permits that have no ``reject_reason``."""
    keyed_df = with_surrogate_keys(staged.filter(F.isnull("reject_reason")), star)
    available_columns = set(keyed_df.columns)
    return keyed_df.select(
        [name for name in FACTS.columns if name in available_columns]
    )


def build_star(
    staged: DataFrame,
    parents: Sequence[TableSpec] = FACTS.parents,
    only: Callable[[DataFrame, Star], DataFrame] = lambda permits_df, _: permits_df,
) -> Star:
    """Build an unvalidated star schema in temporary storage, with only the facts and ``parents``.

    Uses shrunken dimensions. Neither shrinking nor omitting a dimension changes which permits
    become facts, or their attribute values. Dimensions are built from all permits, but ``only``
    can filter the permits that become facts before the join to the large location dimension.
    """
    dimensions = [dim for dim in DIMENSIONS if dim in parents]
    include_dates = DATES in parents
    shrunken_dims = [dimension.shrunken() for dimension in dimensions]
    materialized_df = freeze_staging(staged, shrunken_dims, include_dates)

    def build_dimension(dimension: Dimension) -> DataFrame:
        return dimension.typed(build_members(materialized_df, dimension))

    dimension_dfs = run_concurrently(
        staged.sparkSession, *(partial(build_dimension, dim) for dim in shrunken_dims)
    )
    star = dict(zip(dimensions, dimension_dfs))
    if include_dates:
        star[DATES] = build_date_rows(materialized_df)
    return star | {FACTS: build_fact_rows(only(materialized_df, star), star)}


def labels(star: Star, dimension: Dimension, attributes: Sequence[str]) -> DataFrame:
    """Select a dimension's key and any of ``attributes`` that it has, lowercased for reports."""
    columns = [
        F.lower(name).alias(name) for name in attributes if name in dimension.attributes
    ]
    return star[dimension].select(dimension.primary_key, *columns)


def owners(attributes: Sequence[str]) -> list[Dimension]:
    """Return the dimensions that contain any of ``attributes``."""
    return [
        dimension
        for dimension in DIMENSIONS
        if set(dimension.attributes) & set(attributes)
    ]


def with_dimension_attributes(
    facts: DataFrame, star: Star, attributes: Sequence[str]
) -> DataFrame:
    """Enrich persisted facts with text attributes by joining dimensions on their surrogate keys."""
    enriched_df = facts
    for dimension in owners(attributes):
        lookup_df = labels(star, dimension, attributes)
        enriched_df = join_lookup(
            enriched_df, lookup_df, [dimension.primary_key], origin=facts
        )
    return enriched_df.select(*facts.columns, *attributes)
