"""Check physical plans for the optimizations that let jobs scale to large datasets."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lotledger.functions.dates import is_in_year_range
from lotledger.operators.joins import join_lookup
from lotledger.plans.fraud import screening, transactions
from lotledger.plans.permits import (
    audits,
    cleaning,
    profiles,
    reports,
    star,
    trends,
    warehouse,
)
from lotledger.plans.permits.star import DATES
from lotledger.plans.prices import analysis
from tests.helpers import get_physical_plan, recorded_plans


def test_cleaning_shuffles_once_after_partial_deduplication(spark, sample_dir):
    plan = get_physical_plan(
        cleaning.clean_export(cleaning.read_export(spark, sample_dir))
    )
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_staging_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(
        reports.count_permits_by_month(cleaning.build_staged_permits(spark, sample_dir))
    )
    assert "struct<objectid:bigint,permit_number:bigint,issued_date:string>" in plan


def test_year_filters_are_pushed_down_to_stored_tables(spark, small_dir, output_dir):
    warehouse.build_warehouse(spark, small_dir, output_dir)
    dates_df = warehouse.open_warehouse(spark, output_dir)[DATES]
    plan = get_physical_plan(
        dates_df.filter(is_in_year_range(F.col("issued_date"), 2023, 2025))
    )
    assert "GreaterThanOrEqual(issued_date,2023-01-01)" in plan
    staged_df = cleaning.clean_permits(spark, small_dir, output_dir)
    assert "GreaterThanOrEqual(permit_issued_date," in get_physical_plan(
        reports.count_permits_by_month(staged_df)
    )


def test_lookup_broadcasts_only_small_tables(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, spark.range(10), ["id"])
    )
    large_lookup_plan = get_physical_plan(join_lookup(df, spark.range(10**9), ["id"]))
    assert "Broadcast" not in large_lookup_plan and "_salt" in large_lookup_plan


@pytest.mark.parametrize(
    "job", [reports.permit_star_extract, audits.neighborhood_relabelling]
)
def test_address_join_runs_once(spark, small_dir, no_broadcast, job):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(job(spark, small_dir)))
    assert len(re.findall(r"Join \[_match_0#\d+, _salt", "".join(plans))) == 1


def test_report_filters_permits_before_location_join(spark, small_dir, no_broadcast):
    with mock.patch.object(star, "attach_key", wraps=star.attach_key) as attach_key_spy:
        report = reports.commercial_development(spark, small_dir).collect()
    ((permits_df, _, dimension),) = (
        call.args for call in attach_key_spy.call_args_list
    )
    assert dimension is star.LOCATION
    assert permits_df.count() == sum(row.total_permits for row in report) > 0


def test_csv_lines_are_split_only_once(spark, sample_dir):
    uploaded_df = transactions.read_uploaded_transactions(spark, sample_dir).filter(
        "v1 > 0"
    )
    assert get_physical_plan(uploaded_df).count("regexp_extract_all") == 1


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "job",
    [
        reports.top_neighborhoods,
        reports.commercial_development,
        reports.permit_star_extract,
        warehouse.fact_permits,
        audits.neighborhood_relabelling,
        audits.cleaning_row_audit,
        audits.check_foreign_keys,
        audits.join_fanout_audit,
        profiles.key_uniqueness,
        trends.permit_processing_times,
        trends.quarterly_net_units,
        analysis.yearly_price_change,
        screening.threshold_sweep,
    ],
)
def test_job_plans_avoid_non_scalable_operators(spark, small_dir, job):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(job(spark, small_dir)))
    plan = "".join(plans)
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python|InArrow|collect_list", plan
    )
