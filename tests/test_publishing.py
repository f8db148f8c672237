"""Test that permit updates propagate to staging, the published warehouse and the reports."""

from datetime import date

import pytest

from lotledger.plans.permits import publishing, reports, updates, warehouse
from lotledger.plans.permits.cleaning import clean_permits
from lotledger.plans.permits.staging import StagingTable
from lotledger.plans.permits.star import FACTS
from lotledger.sources.stored import StoredTable
from tests.helpers import (
    Stop,
    add_file,
    permit,
    collect_sorted_rows,
    fail_before_publish,
    update,
)


def zoning_fields(zone, category):
    return {"zoning_primary_zone": zone, "zoning_category": category}


def test_quarantines_invalid_permits_and_publishes_valid_ones(
    spark, tmp_path, output_dir
):
    cases = [
        ("null_key", {"permit_number": None, "source": "s" * 51}),
        ("fact", zoning_fields("a", "usual")),
        ("fact", zoning_fields("A", "USUAL")),
        ("zoning_conflict", zoning_fields("a", None) | {"neighborhood": "Alder"}),
        # These two rows violate column types. Counting them would change the majority zoning.
        ("misfit", zoning_fields("a", None) | {"council_district": 3e9}),
        ("misfit", zoning_fields("a", None) | {"latitude": 999.99999995}),
        ("zoning_conflict", zoning_fields("tied", "one")),
        ("zoning_conflict", zoning_fields("tied", "other")),
        ("no_fact", zoning_fields(None, "one")),
        ("no_fact", zoning_fields(None, "other")),
        ("no_fact", {"type_of_dwelling_unit": "t" * 101}),
    ]
    permits = [permit(n, **overrides) for n, (_, overrides) in enumerate(cases)]
    clean_permits(spark, add_file(tmp_path, "permits_raw", permits), output_dir)
    rows = collect_sorted_rows(
        publishing.warehouse_from_staging(spark, output_dir, from_workbooks=False)
    )
    assert [row[1] for row in rows] == [outcome for outcome, _ in cases]
    assert rows[1] == (
        1,
        "fact",
        date(2023, 5, 6),
        "harbor",
        "c",
        "townhouse",
        "issued",
        1,
    )
    assert rows[3] == (3, "zoning_conflict", *[None] * 6)
    assert rows[8] == (8, "no_fact", date(2023, 5, 6), *[None] * 5)
    report_df = StoredTable(
        spark, f"{output_dir}/reports/commercial_development"
    ).read()
    assert collect_sorted_rows(report_df) == [("harbor", 4, 2)]


def test_every_staged_workbook_permit_has_an_outcome(spark, sample_dir, output_dir):
    result_df = publishing.warehouse_from_staging(spark, sample_dir, output_dir)
    staged_df = StagingTable(spark, output_dir).permits()
    assert collect_sorted_rows(result_df, "permit_number") == collect_sorted_rows(
        staged_df, "permit_number"
    )
    facts_df = warehouse.open_warehouse(spark, output_dir)[FACTS]
    assert result_df.filter("outcome = 'fact'").count() == facts_df.count() > 0


def test_update_run_resumes_after_failure_and_publishes_atomically(
    spark, tmp_path, output_dir
):
    data_dir = add_file(tmp_path, "permits_raw", [permit(n) for n in (1, 2, 3)])
    changes = [update(5, 1, source="s" * 51), update(7, 4, neighborhood="Alder")]
    add_file(
        data_dir, "permit_updates", [*changes, update(6, 2, new_units_permitted=None)]
    )
    with pytest.raises(Stop), fail_before_publish("held_back_permits"):
        publishing.permit_update_run(spark, data_dir, output_dir)
    publishing.publish_staging(spark, output_dir)
    with pytest.raises(Stop), fail_before_publish("/warehouse"):
        publishing.permit_update_run(spark, data_dir, output_dir)
    facts_df = warehouse.open_warehouse(spark, output_dir)[FACTS]
    assert collect_sorted_rows(facts_df, "permit_number") == [(1,), (2,), (3,)]

    # This input directory has no export, only one replayed update and one stale update.
    late_dir = add_file(tmp_path / "late", "permit_updates", [changes[1], update(4, 1)])
    assert collect_sorted_rows(
        publishing.permit_update_run(spark, late_dir, output_dir)
    ) == [
        ("commercial_development", "alder", None, None, None, 4, None, 3, None),
        ("demolitions_by_zoning", None, "c", None, None, 4, 3, None, None),
        ("top_neighborhoods", "alder", None, "townhouse", None, 4, None, None, 1),
        ("units_by_zoning_dwelling", None, "c", "townhouse", None, 4, None, None, None),
    ]
    assert collect_sorted_rows(
        publishing.warehouse_version_diff(spark, output_dir, loads=(1, 3))
    ) == [
        (1, "removed", None, -2, -1, -1),
        (2, "changed", "neighborhood,new_units_permitted", -2, 0, 0),
        (3, "changed", "neighborhood", 0, 0, 0),
        (4, "added", None, 2, 1, 1),
    ]
    assert publishing.warehouse_version_diff(spark, output_dir, loads=(2, 3)).isEmpty()


def test_upserts_reach_warehouse_and_new_export_resets_staging(
    spark, tmp_path, output_dir
):
    data_dir = add_file(tmp_path, "permits_raw", [permit(1)])
    add_file(data_dir, "permit_updates", [update(1, 2)])
    updates.staging_upsert(spark, data_dir, output_dir)
    row_counts_df = warehouse.build_warehouse(
        spark, output_dir, output_dir, from_staging=True
    )
    assert ("fact_permits", 2, True) in collect_sorted_rows(row_counts_df)

    add_file(data_dir, "permits_raw", [permit(2), permit(3)])
    merged_df = updates.staging_upsert(spark, data_dir, output_dir)
    assert collect_sorted_rows(merged_df, "permit_number", "action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "kept"),
    ]


def test_location_dimension_appends_addresses_from_new_export(
    spark, tmp_path, output_dir
):
    add_file(tmp_path, "permit_updates", [update(1, 2, project_address="b")])
    for number, address in enumerate("ac"):
        data_dir = add_file(
            tmp_path, "permits_raw", [permit(number, project_address=address)]
        )
        locations_df = updates.dim_location_append(spark, data_dir, output_dir)
    assert collect_sorted_rows(locations_df, "location_id", "project_address") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
