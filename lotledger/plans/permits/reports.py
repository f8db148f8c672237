"""Housing reports over the star schema. Text is lowercased for comparison and output.

Each report is a function of a star schema. If ``published`` is set, a job reads the warehouse
published in ``data_dir``. Otherwise it builds only the tables that it needs from the export, so it
returns results even when a failed check would block publishing the warehouse.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import is_in_year_range, year_month
from lotledger.operators.constraints import TableSpec
from lotledger.operators.dimensions import attach_key
from lotledger.operators.numbering import with_sorted_row_numbers
from lotledger.operators.ranking import top_n_per_group
from lotledger.plans import job
from lotledger.plans.permits.cleaning import build_staged_permits
from lotledger.plans.permits.export import UNIT_COUNTS
from lotledger.plans.permits.star import (
    DATES,
    DWELLING_UNIT,
    FACTS,
    LOCATION,
    ZONING,
    Star,
    build_star,
    labels,
    owners,
    with_dimension_attributes,
)
from lotledger.plans.permits.warehouse import open_warehouse
from lotledger.session import run_concurrently
from lotledger.sources.folders import checkpoint, materialize, resolve_output_folder
from lotledger.sources.stored import StoredTable, replace_table
from lotledger.sources.workbook_writer import write_workbooks

TOP_RANKS = 3
COMMERCIAL_CLASS = "c"
COMMERCIAL_YEARS = (2023, 2025)
MONTHLY_REPORT = "monthly_permit_counts"
MONTHLY_REPORT_YEAR = 2022


def aggregate_facts(
    facts: DataFrame, star: Star, attributes: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum fact measures by dimension attributes.

    Facts are pre-aggregated by surrogate key before joining. This reduces the join input and
    avoids skew from locations with many permits.
    """
    dimensions = owners(attributes)
    totals_df = facts.groupBy([dimension.primary_key for dimension in dimensions]).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    for dimension in dimensions:
        totals_df = totals_df.join(
            labels(star, dimension, attributes), dimension.primary_key
        )
    return totals_df.groupBy(*attributes).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def rank_neighborhoods(star: Star, top: int = TOP_RANKS) -> DataFrame:
    """Return the top neighborhoods by new units for each dwelling type, including ties."""
    group_keys = ["neighborhood", "dwelling_unit_type"]
    totals_df = aggregate_facts(
        star[FACTS], star, group_keys, total_new_units=F.col("new_units_permitted")
    )
    ranked_df = top_n_per_group(
        totals_df, ["dwelling_unit_type"], "total_new_units", top, "rank_by_type"
    )
    return ranked_df.orderBy("dwelling_unit_type", "rank_by_type", "neighborhood")


def development_in_zoning(
    star: Star,
    pattern: str = COMMERCIAL_CLASS,
    years: tuple[int, int] = COMMERCIAL_YEARS,
) -> DataFrame:
    """Total the new units and permits per neighborhood for zoning classes ILIKE ``pattern``."""
    dates_df = star[DATES].filter(is_in_year_range(F.col("issued_date"), *years))
    facts_df = _filter_by_zoning(star[FACTS], star, pattern)
    totals_df = aggregate_facts(
        facts_df.join(dates_df, "permit_number", "left_semi"),
        star,
        ["neighborhood"],
        total_units=F.col("new_units_permitted"),
        total_permits=F.lit(1),
    )
    return totals_df.orderBy(
        F.desc("total_units"), F.desc("total_permits"), "neighborhood"
    )


def unit_distribution(star: Star) -> DataFrame:
    """Sum new units by zoning class and dwelling type."""
    group_keys = ["zoning_classification", "dwelling_unit_type"]
    totals_df = aggregate_facts(
        star[FACTS], star, group_keys, total_new_units=F.col("new_units_permitted")
    )
    return totals_df.orderBy(
        "zoning_classification", F.desc("total_new_units"), "dwelling_unit_type"
    )


def demolition_totals(star: Star) -> DataFrame:
    """Sum demolished and new units for each zoning class that has demolitions."""
    totals_df = aggregate_facts(
        star[FACTS],
        star,
        ["zoning_classification"],
        total_demolitions=F.col("demolished_units_permitted"),
        total_new_units=F.col("new_units_permitted"),
    )
    return totals_df.filter(F.col("total_demolitions") > 0).orderBy(
        F.desc("total_demolitions"), F.desc("total_new_units"), "zoning_classification"
    )


def count_permits_by_month(
    staged: DataFrame, year: int = MONTHLY_REPORT_YEAR
) -> DataFrame:
    """Count staged permits per issue month of ``year``. Months without permits are omitted."""
    issued_date = F.col("permit_issued_date")
    year_df = staged.filter(is_in_year_range(issued_date, year, year))
    by_month = year_df.groupBy(year_month(issued_date).alias("year_month"))
    # There are at most twelve rows, so coalesce to write a single file.
    counts_df = by_month.agg(F.count("*").alias("permit_count")).coalesce(1)
    return counts_df.sortWithinPartitions("year_month")


def flatten_star(star: Star) -> DataFrame:
    """Denormalize to one row per fact, numbered by ``position`` from newest permit to oldest."""
    attributes = [
        "project_address",
        "neighborhood",
        "zoning_classification",
        "dwelling_unit_type",
        "permit_stage",
        "type_of_permit",
    ]
    joined_df = with_dimension_attributes(star[FACTS], star, attributes).join(
        star[DATES], "permit_number"
    )
    flat_df = joined_df.select(
        "permit_number", "issued_date", *attributes, *UNIT_COUNTS
    )
    return with_sorted_row_numbers(
        flat_df, "position", [F.desc("issued_date"), "permit_number"]
    )


STAR_REPORTS = {
    "top_neighborhoods": rank_neighborhoods,
    "commercial_development": development_in_zoning,
    "units_by_zoning_dwelling": unit_distribution,
    "demolitions_by_zoning": demolition_totals,
}


def write_star_reports(star: Star, output_dir: str, label: str) -> dict[str, DataFrame]:
    """Write each of ``STAR_REPORTS`` that doesn't have ``label`` yet, and read them all back."""
    spark = star[FACTS].sparkSession

    def write_report(name: str) -> DataFrame:
        report_df = STAR_REPORTS[name](star)
        table = StoredTable(spark, f"{output_dir}/reports/{name}", report_df.schema)
        table.replace(report_df, label)
        return table.read()

    return dict(
        zip(
            STAR_REPORTS,
            run_concurrently(
                spark, *(partial(write_report, name) for name in STAR_REPORTS)
            ),
        )
    )


def export_monthly_counts(staged: DataFrame, output_dir: str, label: str) -> DataFrame:
    """Export the monthly counts to the reports folder, unless already written with ``label``."""
    counts_df = count_permits_by_month(staged)
    write_workbooks(counts_df, f"{output_dir}/reports/{MONTHLY_REPORT}", label=label)
    return counts_df


@job
def top_neighborhoods(
    spark: SparkSession, data_dir: str, published: bool = False, top: int = TOP_RANKS
) -> DataFrame:
    """Report the neighborhoods with the most new units of each dwelling type."""
    return rank_neighborhoods(
        _load_or_build_star(spark, data_dir, published, [LOCATION, DWELLING_UNIT]), top
    )


@job
def commercial_development(
    spark: SparkSession,
    data_dir: str,
    published: bool = False,
    pattern: str = COMMERCIAL_CLASS,
    years: tuple[int, int] = COMMERCIAL_YEARS,
) -> DataFrame:
    """Report the neighborhoods with the most new units in commercial zones during ``years``."""
    if published:
        return development_in_zoning(open_warehouse(spark, data_dir), pattern, years)

    def filter_permits(permits_df: DataFrame, parents: Star) -> DataFrame:
        recent_df = permits_df.filter(
            is_in_year_range(F.col("permit_issued_date"), *years)
        )
        keyed_df = attach_key(recent_df, parents[ZONING], ZONING)
        return materialize(_filter_by_zoning(keyed_df, parents, pattern))

    star = build_star(
        build_staged_permits(spark, data_dir),
        [LOCATION, ZONING, DATES],
        only=filter_permits,
    )
    return development_in_zoning(star, pattern, years)


@job
def units_by_zoning_dwelling(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Report the distribution of new units by zoning class and dwelling type."""
    return unit_distribution(
        _load_or_build_star(spark, data_dir, published, [ZONING, DWELLING_UNIT])
    )


@job
def demolitions_by_zoning(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Report the zoning classes with the most demolished units, along with their new units."""
    return demolition_totals(_load_or_build_star(spark, data_dir, published, [ZONING]))


@job
def monthly_permit_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = MONTHLY_REPORT_YEAR,
) -> DataFrame:
    """Count the permits issued in each month of a year, and export the counts as a workbook."""
    counts_df = checkpoint(
        count_permits_by_month(build_staged_permits(spark, data_dir), year)
    )
    write_workbooks(
        counts_df, f"{resolve_output_folder(spark, output_dir)}/{MONTHLY_REPORT}"
    )
    return counts_df


@job
def permit_star_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published: bool = False,
) -> DataFrame:
    """Write the star schema as one denormalized table for dashboards, newest permits first."""
    star = _load_or_build_star(spark, data_dir, published, FACTS.parents)
    extract_df = flatten_star(
        star if published else star | {FACTS: materialize(star[FACTS])}
    )
    replace_table(
        extract_df, f"{resolve_output_folder(spark, output_dir)}/permit_star_extract"
    )
    return extract_df


def _filter_by_zoning(df: DataFrame, star: Star, pattern: str) -> DataFrame:
    zones_df = star[ZONING].filter(F.col("zoning_classification").ilike(pattern))
    return df.join(zones_df, "zoning_id", "left_semi")


def _load_or_build_star(
    spark: SparkSession, data_dir: str, published: bool, parents: Sequence[TableSpec]
) -> Star:
    if published:
        return open_warehouse(spark, data_dir)
    return build_star(build_staged_permits(spark, data_dir), parents)
