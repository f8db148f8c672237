"""Test that streaming matches batch output regardless of arrival order, batch size or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from lotledger.operators.constraints import count_key_violations
from lotledger.plans.permits.star import DIMENSIONS, FACTS
from lotledger.sources.stored import AppendedTable
from lotledger.streaming import payments, permits
from lotledger.streaming.uploads import stream_workbook_ingest
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    stopping,
    fail_before_publish,
    update,
)
from tests.sheets import reference_read_sheet, workbook


def run_with_restart(spark, job, table, rows, data_dir, failure_context):
    """Stream the shuffled rows as four files, failing once in the second batch and restarting."""
    random.Random(3).shuffle(rows)

    def write_and_run(*parts):
        for part in parts:
            add_file(data_dir, table, rows[part::4])
        return job(spark, str(data_dir), f"{data_dir}/output", max_files_per_batch=1)

    write_and_run(0)
    with pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ), failure_context:
        write_and_run(1, 2)
    write_and_run(3)
    return write_and_run()


@pytest.mark.parametrize(
    ("job", "stop_at"),
    [
        (permits.stream_staging_upsert, "permit_staging"),
        (permits.stream_monthly_permit_counts, "monthly_permit_counts"),
        (permits.stream_monthly_permit_counts, "counted_permits"),
    ],
)
def test_permit_tables_match_batch_results(spark, awkward_dir, tmp_path, job, stop_at):
    rows = read_rows(awkward_dir, "permit_updates")
    result_df = run_with_restart(
        spark, job, "permit_updates", rows, tmp_path, fail_before_publish(stop_at)
    )
    assert_matches_sql(result_df, job.__name__, awkward_dir)


@pytest.mark.parametrize("stop_at", ["fact_permits", "permit_dates"])
def test_streaming_warehouse_matches_batch_results(
    spark, awkward_dir, tmp_path, stop_at
):
    rows = read_rows(awkward_dir, "permit_updates")
    job = permits.stream_warehouse_load
    facts_df = run_with_restart(
        spark, job, "permit_updates", rows, tmp_path, fail_before_publish(stop_at)
    )
    surrogate_keys = [dimension.primary_key for dimension in DIMENSIONS]
    assert_matches_sql(
        facts_df.drop(*surrogate_keys), "live_facts_without_ids", awkward_dir
    )
    star = permits.StreamingWarehouse(spark, f"{tmp_path}/output/live_warehouse").star()
    assert count_key_violations(star).filter("rule != 'unique key'").isEmpty()


def test_incomplete_update_deletes_fact_and_stale_update_does_not_restore_it(
    spark, tmp_path, output_dir
):
    def apply_updates(*updates):
        data_dir = add_file(tmp_path, "permit_updates", list(updates))
        permits.stream_warehouse_load(spark, data_dir, output_dir)
        return permits.StreamingWarehouse(spark, f"{output_dir}/live_warehouse").star()

    star_before = apply_updates(update(1, 7), update(2, 8))
    apply_updates(update(5, 7, permit_stage=None, project_address="0 First St"))
    star_after = apply_updates(update(3, 7))
    assert collect_sorted_rows(star_after[FACTS]) == collect_sorted_rows(
        star_before[FACTS].filter("permit_number = 8")
    )
    for dimension in DIMENSIONS:
        assert set(collect_sorted_rows(star_before[dimension])) <= set(
            collect_sorted_rows(star_after[dimension])
        )


def test_monthly_counts_drop_months_with_no_remaining_permits(
    spark, tmp_path, output_dir
):
    for update_id, issued in [
        (1, "2022-01-05"),
        (3, "2022-03-05"),
        (2, "2022-02-05"),
        (4, "tbd"),
    ]:
        revision = update(update_id, None, issued_date=issued)
        data_dir = add_file(tmp_path, "permit_updates", [revision])
        counts_df = permits.stream_monthly_permit_counts(spark, data_dir, output_dir)
    assert collect_sorted_rows(counts_df) == [("2022-03", 1, 2)]


@pytest.mark.parametrize(
    "job", [payments.stream_daily_fraud_metrics, payments.stream_target_correlation]
)
@pytest.mark.parametrize("figures_written", [False, True])
def test_payment_metrics_match_batch_results(
    spark, awkward_dir, tmp_path, job, figures_written
):
    failure_context = (
        stopping(payments, "record_payments")
        if figures_written
        else fail_before_publish("figures")
    )
    rows = read_rows(awkward_dir, "card_feed")
    result_df = run_with_restart(
        spark, job, "card_feed", rows, tmp_path, failure_context
    )
    assert_matches_sql(result_df, job.__name__, awkward_dir)


def test_fraud_scores_are_independent_of_batching(spark, awkward_dir, tmp_path):
    add_file(tmp_path, "card_transactions", read_rows(awkward_dir, "card_transactions"))
    rows = read_rows(awkward_dir, "card_feed")
    job = payments.stream_fraud_scoring
    failure_context = stopping(payments, "record_payments")
    scores_df = run_with_restart(
        spark, job, "card_feed", rows, tmp_path, failure_context
    )
    assert scores_df.count() == len({row["id"] for row in rows})
    assert_same_rows(scores_df.collect(), job(spark, awkward_dir).collect())


@pytest.mark.parametrize("stop_at", ["landing", "file_log"])
def test_each_workbook_is_ingested_exactly_once(spark, sample_dir, tmp_path, stop_at):
    files = read_rows(sample_dir, "permit_workbooks")
    expected = []
    for file in files:
        sheet = reference_read_sheet(file["content"])
        header = (sheet or {}).pop(1, {})
        columns = [
            n
            for n, text in header.items()
            if text.strip().lower() == "new units permitted"
        ]
        units = [cells.get(min(columns, default=0)) for cells in (sheet or {}).values()]
        total = sum(value for value in units if isinstance(value, float))
        status = "unreadable" if sheet is None else "loaded"
        expected.append((file["file_id"], file["file_name"], status, len(units), total))

    failure_context = fail_before_publish(stop_at)
    log_df = run_with_restart(
        spark,
        stream_workbook_ingest,
        "permit_workbooks",
        files,
        tmp_path,
        failure_context,
    )
    assert collect_sorted_rows(log_df) == sorted(expected)
    landing_df = AppendedTable(spark, f"{tmp_path}/output/live_uploads/landing").read()
    landing_counts = collect_sorted_rows(landing_df.groupBy("file_id").count())
    assert landing_counts == collect_sorted_rows(
        log_df.filter("row_count > 0"), "file_id", "row_count"
    )
    unreadable_df = AppendedTable(
        spark, f"{tmp_path}/output/live_uploads/unreadable_workbooks"
    ).read()
    assert collect_sorted_rows(unreadable_df, "file_id") == collect_sorted_rows(
        log_df.filter("status != 'loaded'"), "file_id"
    )


def test_upload_stream_ingests_late_arriving_files(spark, tmp_path, output_dir):
    (tmp_path / "permit_workbooks").mkdir()
    for units, mtime in [(5, 1_800_000_000), (7, 1_500_000_000)]:
        path = tmp_path / "permit_workbooks" / f"{units}.xlsx"
        path.write_bytes(workbook(["New Units Permitted"], [units]))
        os.utime(path, (mtime, mtime))
        log_df = stream_workbook_ingest(spark, str(tmp_path), output_dir)
    assert collect_sorted_rows(log_df, "file_name", "new_units") == [
        ("5.xlsx", 5),
        ("7.xlsx", 7),
    ]


def test_unsupported_streaming_source_raises(spark, tmp_path):
    (tmp_path / "card_feed.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="can be streamed"):
        payments.stream_daily_fraud_metrics(spark, str(tmp_path))
