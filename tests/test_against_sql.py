"""Compare every job expressible in SQL with its reference query, on sample and edge-case data."""

import pytest

from lotledger.cli import find_jobs
from lotledger.expected import load_expected_sql
from tests.helpers import assert_matches_sql, collect_sorted_rows, run_sql

JOBS = find_jobs()
SURROGATE_KEYS = ("location_id", "zoning_id", "dwelling_unit_id", "permit_type_id")


@pytest.mark.parametrize("name", [name for name in JOBS if load_expected_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    ("name", "members"),
    [
        ("dim_location", "location_members"),
        ("dim_zoning", "zoning_members"),
        ("dim_permit_type", "permit_type_members"),
        ("dim_dwelling_unit", "dwelling_unit_members"),
        ("dim_location_append", "appended_locations"),
    ],
)
def test_dimension_has_expected_members_and_contiguous_keys(
    spark, data_dir, name, members
):
    dimension_df = JOBS[name](spark, data_dir)
    assert_matches_sql(dimension_df.drop(*SURROGATE_KEYS), members, data_dir)
    keys = [
        key for (key,) in collect_sorted_rows(dimension_df, dimension_df.columns[0])
    ]
    assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize(
    ("name", "facts"),
    [
        ("fact_permits", "facts_without_ids"),
        ("stream_warehouse_load", "live_facts_without_ids"),
    ],
)
def test_fact_foreign_keys_resolve_to_expected_attributes(spark, data_dir, name, facts):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df.drop(*SURROGATE_KEYS), facts, data_dir)
    assert all(all(keys) for keys in collect_sorted_rows(result_df, *SURROGATE_KEYS))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "permit_star_extract",
        "cleaning_row_audit",
        "check_foreign_keys",
        "fact_append_ignore",
        "staging_upsert",
        "permits_vs_prices_monthly",
    ],
)
def test_salted_joins_match_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


def test_approx_dimension_sizes_are_within_tolerance(spark, data_dir):
    _, exact = run_sql("exact_dimension_sizes", data_dir)
    estimated = collect_sorted_rows(JOBS["approx_dimension_sizes"](spark, data_dir))
    for actual, expected in zip(estimated, sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
