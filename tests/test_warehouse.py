import os
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotledger.operators.constraints import count_key_violations
from lotledger.plans.permits import reports, typed_loads, updates, warehouse
from lotledger.plans.permits.refresh import permit_refresh_run
from lotledger.plans.permits.reports import STAR_REPORTS
from lotledger.plans.permits.star import DATES, FACTS, LOCATION, TABLES
from lotledger.sources.stored import AppendedTable, StoredTable
from lotledger.sources.typed import TypedTable
from lotledger.sources.workbook_writer import read_workbooks
from tests.helpers import (
    Stop,
    add_file,
    assert_matches_sql,
    permit,
    collect_sorted_rows,
    stopping,
    fail_before_publish,
    update,
)


def write_export(data_dir, *permits):
    return add_file(data_dir, "permits_raw", list(permits))


def published(output_dir):
    return sorted(Path(output_dir).rglob("_PUBLISHED"))


def test_published_warehouse_has_expected_types_and_reports(
    spark, sample_dir, output_dir
):
    for _ in range(2):
        row_counts_df = warehouse.build_warehouse(
            spark, sample_dir, output_dir, namespace="city"
        )
    assert collect_sorted_rows(row_counts_df) == sorted(
        (spec.name, spark.table(f"city.{spec.name}").count(), True) for spec in TABLES
    )
    types = dict(
        collect_sorted_rows(
            spark.sql("DESCRIBE city.location_dim"), "col_name", "data_type"
        )
    )
    assert (types["project_address"], types["longitude"]) == (
        "varchar(255)",
        "decimal(10,7)",
    )
    for name in (*STAR_REPORTS, "permit_star_extract"):
        report_df = getattr(reports, name)(spark, output_dir, published=True)
        assert_matches_sql(report_df, name, sample_dir)


@pytest.mark.parametrize(
    ("flaw", "complaint"),
    [
        ({"permit_number": None}, "permit_dates: 1 violations of primary key"),
        ({"zoning_category": "other"}, "zoning_dim: 1 violations of unique key"),
        ({"source": "s" * 51}, "permit_type_dim: 1 violations of column types"),
        ({"latitude": 999.99999995}, "location_dim: 1 violations of column types"),
        ({"council_district": 3e9}, "location_dim: 1 violations of column types"),
    ],
)
def test_failed_validation_preserves_previous_warehouse(
    spark, tmp_path, output_dir, caplog, flaw, complaint
):
    data_dir = write_export(tmp_path, permit(1))
    warehouse.build_warehouse(spark, data_dir, output_dir, namespace="kept")
    write_export(tmp_path, permit(2, **flaw), permit(3))
    status_df = warehouse.build_warehouse(spark, data_dir, output_dir, namespace="kept")
    assert collect_sorted_rows(status_df, "published") == [(False,)] * 6
    assert complaint in caplog.text
    assert warehouse.open_warehouse(spark, output_dir)[FACTS].count() == 1
    assert spark.table("kept.fact_permits").count() == 1


def test_catalog_resolves_relative_warehouse_path_with_special_characters(
    spark, tmp_path
):
    relative_path = os.path.relpath(tmp_path / "the city's output")
    warehouse.build_warehouse(
        spark, write_export(tmp_path, permit(1)), relative_path, namespace="near"
    )
    assert spark.table("near.fact_permits").count() == 1


def test_null_zones_and_long_dwelling_text_do_not_block_publishing(spark, tmp_path):
    data_dir = write_export(
        tmp_path,
        permit(1, zoning_primary_zone=None),
        permit(2, zoning_primary_zone=None, zoning_category="other"),
        permit(3, type_of_dwelling_unit="t" * 101),
        permit(4, zoning_primary_zone="lr1"),
    )
    row_counts_df = warehouse.build_warehouse(spark, data_dir)
    assert ("fact_permits", 1, True) in collect_sorted_rows(row_counts_df)


def test_counts_primary_and_foreign_key_violations(spark, tmp_path, output_dir):
    warehouse.build_warehouse(
        spark, write_export(tmp_path, permit(1), permit(2)), output_dir
    )
    star = warehouse.open_warehouse(spark, output_dir)
    orphan_df = (
        star[FACTS]
        .filter("permit_number = 1")
        .withColumn("location_id", F.lit(9).cast("long"))
    )
    assert collect_sorted_rows(
        count_key_violations(star | {FACTS: star[FACTS].union(orphan_df)})
    ) == [
        ("fact_permits", "foreign key to location_dim", 1),
        ("fact_permits", "primary key", 1),
    ]


def test_address_in_two_neighborhoods_does_not_duplicate_facts(spark, tmp_path):
    data_dir = write_export(
        tmp_path,
        permit(1, neighborhood="B"),
        permit(2, neighborhood="a", project_address="1 MAIN ST"),
    )
    facts_df = warehouse.fact_permits(spark, data_dir)
    assert collect_sorted_rows(facts_df, "permit_number", "neighborhood") == [
        (1, "a"),
        (2, "a"),
    ]


@pytest.mark.parametrize(
    ("build", "flaw"),
    [
        (warehouse.dim_location, {"neighborhood": "n" * 101}),
        (warehouse.dim_location, {"council_district": 3e9}),
        (warehouse.dim_zoning, {"zoning_class": "NC"}),
        (warehouse.dim_zoning, {"zoning_report_zone": "z" * 51}),
        (warehouse.dim_permit_type, {"permit_stage": "s" * 51}),
        (warehouse.permit_dates, {"permit_number": None}),
    ],
)
def test_strict_table_is_published_only_when_valid(
    spark, tmp_path, output_dir, build, flaw
):
    build(spark, write_export(tmp_path, permit(1)), output_dir)
    assert len(published(output_dir)) == 1
    assert (
        build(spark, write_export(tmp_path, permit(2, **flaw)), output_dir).count() == 2
    )
    assert len(published(output_dir)) == 1


def test_top_neighborhoods_keeps_ties_and_sorts_by_rank(spark, tmp_path):
    permits = (
        permit(
            n, project_address=f"{n}", neighborhood=f"n{n}", new_units_permitted=units
        )
        for n, units in enumerate([5, 1, 9, 5, 7, None])
    )
    ranked_rows = reports.top_neighborhoods(
        spark, write_export(tmp_path, *permits)
    ).collect()
    assert [(row.total_new_units, row.rank_by_type) for row in ranked_rows] == [
        (9, 1),
        (7, 2),
        (5, 3),
        (5, 3),
    ]


def test_extract_is_written_in_position_order(spark, sample_dir, output_dir):
    row_count = reports.permit_star_extract(spark, sample_dir, output_dir).count()
    files = sorted(Path(output_dir).rglob("part-*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, row_count + 1))


def test_monthly_counts_are_exported_in_order(spark, sample_dir, output_dir):
    counts_df = reports.monthly_permit_counts(spark, sample_dir, output_dir)
    exported_df = read_workbooks(
        spark, f"{output_dir}/monthly_permit_counts", counts_df.schema
    )
    assert (
        exported_df.collect() == counts_df.collect() == collect_sorted_rows(counts_df)
    )


def test_refresh_resumes_after_failures_and_skips_completed_steps(
    spark, small_dir, output_dir
):
    for table in ("staging", "warehouse", "top_neighborhoods", "control_totals"):
        with pytest.raises(Stop), fail_before_publish(table):
            permit_refresh_run(spark, small_dir, output_dir)
    for namespace in ("resumed", "shown_again"):
        totals_df = permit_refresh_run(spark, small_dir, output_dir, namespace)
        assert len(spark.catalog.listTables(namespace)) == len(TABLES)
        assert_matches_sql(totals_df, "permit_refresh_run", small_dir)
    table_dirs = [marker.parents[1] for marker in published(output_dir)]
    assert len(table_dirs) == len(set(table_dirs)) == 9
    for name in STAR_REPORTS:
        report_df = StoredTable(spark, f"{output_dir}/reports/{name}").read()
        assert_matches_sql(report_df, name, small_dir)


def test_refresh_fully_reprocesses_changed_export(spark, tmp_path, output_dir):
    permit_refresh_run(spark, write_export(tmp_path, permit(1)), output_dir)
    data_dir = write_export(tmp_path, permit(2), permit(3, project_address=None))
    assert collect_sorted_rows(
        permit_refresh_run(spark, data_dir, output_dir), "stage", "row_count"
    ) == [
        ("facts", 2),
        ("raw", 3),
        ("rejects", 1),
        ("staging", 3),
    ]


def test_refresh_records_warehouse_validation_failures_and_skips_rebuild(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        permit_refresh_run(spark, awkward_dir, output_dir)
    assert (
        StoredTable(spark, f"{output_dir}/withheld_warehouse").read().first().failures
    )
    assert len(list(Path(output_dir, "warehouse").iterdir())) == 1
    assert not published(f"{output_dir}/warehouse")


def test_strict_load_is_atomic(spark, tmp_path, output_dir):
    table = TypedTable(spark, output_dir, typed_loads.CHECKED_EXPORT)
    data_dir = write_export(tmp_path, permit(1, longitude=-122.12345675))
    for _ in range(2):
        assert typed_loads.strict_load_violations(spark, data_dir, output_dir).isEmpty()
    write_export(tmp_path, permit(2), permit(3, source="s" * 51))
    violations_df = typed_loads.strict_load_violations(spark, data_dir, output_dir)
    assert collect_sorted_rows(violations_df) == [(3, "source", "too_long", 51, None)]
    assert collect_sorted_rows(table.read(), "objectid", "longitude") == [
        (1, Decimal("-122.1234568"))
    ]


@pytest.mark.parametrize("load", [typed_loads.lenient_load, updates.staging_upsert])
def test_loading_updates_is_idempotent(spark, awkward_dir, output_dir, load):
    load(spark, awkward_dir, output_dir)
    assert_matches_sql(load(spark, awkward_dir, output_dir), load.__name__, awkward_dir)


def test_appended_locations_keep_their_ids(spark, awkward_dir, output_dir):
    initial_df = updates.dim_location_append(spark, awkward_dir, output_dir)
    is_new_flags = [
        is_new for _, is_new in collect_sorted_rows(initial_df, "location_id", "is_new")
    ]
    assert is_new_flags == sorted(is_new_flags) and any(is_new_flags)
    rerun_df = updates.dim_location_append(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        initial_df.withColumn("is_new", F.lit(False))
    )


def test_fact_append_assigns_keys_and_dates_without_overwriting(
    spark, tmp_path, output_dir
):
    data_dir = write_export(tmp_path, permit(1), permit(2, project_address=None))
    incoming_updates = [
        update(1, 1, new_units_permitted=10),
        update(2, 2, new_units_permitted=20, issued_date="2024-01-01"),
        update(3, 3, project_address="Nowhere"),
        update(4, 3, new_units_permitted=40, project_address="1 MAIN ST"),
        update(5, 3),
        update(6, None),
    ]
    add_file(data_dir, "permit_updates", incoming_updates * 2)
    with pytest.raises(Stop), stopping(AppendedTable, "publish"):
        updates.fact_append_ignore(spark, data_dir, output_dir)
    star_before = warehouse.open_warehouse(spark, output_dir)
    assert (star_before[FACTS].count(), star_before[DATES].count()) == (1, 2)

    outcomes = collect_sorted_rows(
        updates.fact_append_ignore(spark, data_dir, output_dir)
    )
    assert [outcome for _, _, outcome in outcomes] == (
        "duplicate inserted no_parent inserted duplicate incomplete".split()
    )
    rerun_df = updates.fact_append_ignore(spark, data_dir, output_dir)
    assert rerun_df.filter("outcome = 'inserted'").isEmpty()

    report_df = reports.top_neighborhoods(spark, output_dir, published=True)
    assert collect_sorted_rows(report_df) == [("harbor", "townhouse", 62, 1)]
    star = warehouse.open_warehouse(spark, output_dir)
    units = collect_sorted_rows(star[FACTS], "permit_number", "new_units_permitted")
    assert units == [(1, 2), (2, 20), (3, 40)]
    assert collect_sorted_rows(star[DATES], F.year("issued_date")) == [(2023,)] * 3
    assert star[LOCATION].count() == 2 and count_key_violations(star).isEmpty()
