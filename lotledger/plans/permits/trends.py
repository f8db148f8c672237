"""Permit processing, completion and demolition trends. Text is lowercased for grouping and output.

These reports read staging rather than the star schema, so every permit keeps its own neighborhood.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import quarter_start
from lotledger.operators.columns import melt
from lotledger.operators.correlation import moments, pearson_r
from lotledger.operators.quantiles import quantiles_by_group
from lotledger.plans import job
from lotledger.plans.permits.cleaning import build_staged_permits


@job
def permit_processing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review and construction durations in days, per issue year and permit type.

    Review runs from application to issue, and construction from issue to the final date. Durations
    that are negative or have a missing date are excluded.
    """

    def days_between(start: str, end: str) -> Column:
        duration = F.datediff(F.col(end).cast("date"), F.col(start).cast("date"))
        return F.when(duration >= 0, duration)

    def get_phase_stat(phase: str, statistic: str) -> Column:
        return F.max(F.when(F.col("phase") == phase, F.col(statistic)))

    group_keys = ["issue_year", "type_of_permit"]
    durations_df = build_staged_permits(spark, data_dir).select(
        F.year("permit_issued_date").alias("issue_year"),
        F.lower("type_of_permit").alias("type_of_permit"),
        days_between("application_date", "permit_issued_date").alias("review"),
        days_between("permit_issued_date", "permit_final_date").alias("build"),
    )
    melted_df = melt(
        durations_df, ["review", "build"], group_keys, name="phase", value_type="int"
    )
    stats_df = quantiles_by_group(
        melted_df, [*group_keys, "phase"], {"median": 0.5, "p90": 0.9}
    )
    return stats_df.groupBy(group_keys).agg(
        get_phase_stat("review", "row_count").alias("permit_count"),
        get_phase_stat("review", "value_count").alias("review_count"),
        get_phase_stat("review", "median").alias("review_median_days"),
        get_phase_stat("review", "p90").alias("review_p90_days"),
        get_phase_stat("build", "value_count").alias("build_count"),
        get_phase_stat("build", "median").alias("build_median_days"),
    )


@job
def quarterly_net_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum permitted, completed and outstanding net units per neighborhood and quarter.

    The running balance is computed after aggregation, so the window has one row per quarter.
    """
    issued_date = F.col("permit_issued_date").cast("date")
    final_date = F.col("permit_final_date").cast("date")
    units = F.zeroifnull("net_units_permitted")
    zero = F.lit(0)

    def build_event(
        event_date: Column, issued_units: Column, completed_units: Column
    ) -> Column:
        return F.struct(
            quarter_start(event_date).alias("quarter_start"),
            issued_units.alias("issued_units"),
            completed_units.alias("completed_units"),
        )

    events = F.array(
        build_event(issued_date, units, zero),
        build_event(F.when(final_date >= issued_date, final_date), zero, units),
    )
    events_df = build_staged_permits(spark, data_dir).select(
        F.lower("neighborhood").alias("neighborhood"), F.inline(events)
    )
    quarterly_df = (
        events_df.dropna(subset="quarter_start")
        .groupBy("neighborhood", "quarter_start")
        .agg(*(F.sum(name).alias(name) for name in ("issued_units", "completed_units")))
    )
    cumulative_window = Window.partitionBy("neighborhood").orderBy("quarter_start")
    balance = F.sum(F.col("issued_units") - F.col("completed_units")).over(
        cumulative_window
    )
    return quarterly_df.withColumn("outstanding_units", balance)


@job
def demolition_new_units_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate demolished and new units across neighborhoods (Pearson's r), per zoning class."""
    neighborhood_totals_df = (
        build_staged_permits(spark, data_dir)
        .dropna(subset="neighborhood")
        .withColumn("zoning_classification", F.lower("zoning_classification"))
        .groupBy("zoning_classification", F.lower("neighborhood"))
        .agg(
            F.zeroifnull(F.sum("demolished_units_permitted")).alias("demolished"),
            F.zeroifnull(F.sum("new_units_permitted")).alias("added"),
        )
    )
    zoning_stats_df = neighborhood_totals_df.groupBy("zoning_classification").agg(
        F.sum("demolished").alias("total_demolitions"),
        F.sum("added").alias("total_new_units"),
        *moments("demolished", "added"),
    )
    return zoning_stats_df.select(
        "zoning_classification",
        F.col("pair_count").alias("neighborhood_count"),
        "total_demolitions",
        "total_new_units",
        pearson_r(),
    )
