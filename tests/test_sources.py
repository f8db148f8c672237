import os
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotledger.plans.fraud.transactions import transactions_csv_ingest
from lotledger.plans.permits.workbooks import workbook_scan
from lotledger.sources import csv_files, folders
from lotledger.sources.inputs import (
    EMPTY_UPLOAD_REASON,
    HIDDEN_UPLOAD_REASON,
    read_table,
)
from lotledger.sources.stored import AppendedTable, KeyedTable, StoredTable
from lotledger.streaming.uploads import stream_workbook_ingest
from tests.helpers import (
    add_file,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    uploads,
)
from tests.sheets import workbook

KEYED_SCHEMA = "key int, revision int, value string"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in folders.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_df = folders.materialize(spark.range(3))
    with folders.scratch_scope(spark):
        scoped_path = folders.materialize(outer_df).inputFiles()[0]
        assert folders.glob_paths(spark, scoped_path)
    assert not folders.glob_paths(spark, scoped_path) and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = StoredTable(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(5).filter("id < 4 OR raise_error('made-up failure') IS NULL")
        )
    assert table.read().count() == 2
    table.replace(table.read().union(table.read()))
    assert (snapshot_df.count(), table.read().count()) == (2, 4)


def test_append_is_idempotent_per_label(spark, output_dir):
    table = AppendedTable(spark, output_dir, "id long")
    assert table.read().count() == 0
    for label in ("batch0", "batch1", "batch1", None, None):
        table.append(spark.range(3), label)
    assert table.read().count() == 12


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_keeps_highest_revision_regardless_of_compaction(
    spark, output_dir, compact_after
):
    table = KeyedTable(
        spark, output_dir, KEYED_SCHEMA, ["key"], "revision", compact_after
    )
    table.replace(
        spark.createDataFrame([(1, None, "base"), (9, None, "base")], KEYED_SCHEMA)
    )
    batches = [
        [(1, 5, "new"), (None, 2, "null key"), (1, 4, "older")],
        [(1, 3, "late"), (2, 1, "other"), (2, 1, "other")],
        [],
        [(None, 6, "null again")],
        [(None, 2, "null key")],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(spark.createDataFrame(batch, KEYED_SCHEMA), f"batch{batch_id}")
    assert collect_sorted_rows(table.read()) == [
        (None, 6, "null again"),
        (1, 5, "new"),
        (2, 1, "other"),
        (9, None, "base"),
    ]


def test_small_upserts_do_not_shuffle_or_rewrite_large_table(
    spark, output_dir, no_broadcast
):
    table = KeyedTable(
        spark, output_dir, KEYED_SCHEMA, ["key"], "revision", compact_after=4
    )
    table.replace(
        spark.range(100_000).selectExpr("int(id) key", "0 revision", "uuid() value")
    )
    base_path = table.latest()
    with recorded_plans() as plans:
        for revision in range(1, 9):
            batch = [
                (revision % 3, revision, "new"),
                (None, revision, "null key"),
                (5, 0, "late"),
            ]
            table.upsert(spark.createDataFrame(batch, KEYED_SCHEMA))
    *plan_prefix, scan = plans[0].partition("FileScan")
    assert (
        "ReadSchema: struct<key:int,revision:int>" in scan and "In(key, [1,5])" in scan
    )
    assert (
        re.findall(r"\w*(?:Exchange|Join)", plan_prefix[0])[-1] == "BroadcastHashJoin"
    )

    assert [version.path for version in table.versions() if version.kind == "full"] == [
        base_path
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) < 4
    assert collect_sorted_rows(
        table.read().filter("revision > 0"), "key", "revision"
    ) == [
        (None, 8),
        (0, 6),
        (1, 7),
        (2, 8),
    ]
    assert table.read().count() == 100_001
    with pytest.raises(ValueError, match="has changes"):
        StoredTable(spark, output_dir).read()


def test_empty_and_hidden_uploads_are_logged_as_rejected(spark, tmp_path, output_dir):
    content = workbook(["New Units Permitted"], [5])
    for table in ("permit_workbooks", "transaction_files"):
        (tmp_path / table).mkdir()
        for name, data in (
            ("a.xlsx", content),
            ("_march.xlsx", content),
            ("empty.xlsx", b""),
        ):
            (tmp_path / table / name).write_bytes(data)
    assert workbook_scan(spark, str(tmp_path), output_dir).count() == 1
    transactions_csv_ingest(spark, str(tmp_path), output_dir)
    for table in ("unreadable_workbooks", "refused_transaction_files"):
        rejected_rows = collect_sorted_rows(
            StoredTable(spark, f"{output_dir}/{table}").read().drop("file_id")
        )
        assert rejected_rows == [
            ("_march.xlsx", HIDDEN_UPLOAD_REASON),
            ("empty.xlsx", EMPTY_UPLOAD_REASON),
        ]
    for _ in range(2):
        log_df = stream_workbook_ingest(spark, str(tmp_path), output_dir)
        assert collect_sorted_rows(log_df, "file_name", "status") == [
            ("_march.xlsx", "unreadable"),
            ("a.xlsx", "loaded"),
            ("empty.xlsx", "unreadable"),
        ]


def test_upload_id_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lotledger.sources.inputs._IDS_PER_MILLISECOND", 1)
    (tmp_path / "permit_workbooks").mkdir()
    for name in "ab":
        (tmp_path / "permit_workbooks" / name).write_text(name)
        os.utime(tmp_path / "permit_workbooks" / name, (1.5, 1.5))
    for job in (workbook_scan, stream_workbook_ingest):
        with pytest.raises(ValueError, match="same id"):
            job(spark, str(tmp_path))


def test_upload_ids_are_stable_and_ordered_by_modification_time(spark, tmp_path):
    def upload_and_read(name, mtime):
        path = tmp_path / "uploads" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(name)
        os.utime(path, (mtime, mtime))
        return collect_sorted_rows(read_table(spark, str(tmp_path), "uploads"))

    upload_and_read("b.csv", 1_800_000_001.25)
    rows_before = upload_and_read("a.csv", 1_800_000_001.5)
    rows_after = upload_and_read("c.csv", 1_800_000_000)
    assert [content for _, _, content in rows_after] == [b"c.csv", b"b.csv", b"a.csv"]
    assert rows_after[1:] == rows_before
    with pytest.raises(FileNotFoundError, match="No other.parquet"):
        read_table(spark, str(tmp_path), "other")


def test_read_table_infers_csv_schema(spark, tmp_path):
    (tmp_path / "payments.csv").write_text('id,Amount,Note\n1,2.5,"a ""b"", c"\n2,,\n')
    df = read_table(spark, str(tmp_path), "payments")
    assert df.dtypes == [("id", "int"), ("Amount", "double"), ("Note", "string")]
    assert collect_sorted_rows(df) == [(1, 2.5, 'a "b", c'), (2, None, None)]


def test_parse_lines_enforces_strict_csv_grammar(spark):
    # The malformed lines are synthetic test data.
    expected = {
        '1,"a ""b"", c",2.5e1': ("ok", 1, 'a "b", c', 25.0),
        '"-2",5" pipe,""': ("ok", -2, '5" pipe', None),
        ",,": ("ok", None, None, None),
        "13,unlucky,1": ("bad_value", None, None, None),
        "2147483648,too large,1": ("bad_value", None, None, None),
        "1,padded, 1": ("bad_value", None, None, None),
        '1,x,"1,204.50"': ("bad_value", None, None, None),
        "1,x,1,204.50": ("field_count", None, None, None),
        "1": ("field_count", None, None, None),
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    column_types = {"n": "int", "note": "string", "x": "double"}
    parsed_df = csv_files.parse_lines(
        lines_df, column_types, accept=~F.col("n").eqNullSafe(13)
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_large_file_is_split_across_partitions(spark):
    contents = [(1, b"n\r\n1\r\n\r\n2"), (2, b"n\n" + b"7\n" * 20_000)]
    files_df = spark.createDataFrame(contents, "file_id long, content binary")
    lines_df = csv_files.split_numbered_lines(files_df)
    assert collect_sorted_rows(lines_df) == [
        (1, 2, "1"),
        (1, 4, "2"),
        *((2, n, "7") for n in range(2, 20_002)),
    ]
    assert (
        max(
            size
            for _, size in lines_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000
    )


def test_reading_many_files_shuffles_only_oversized_ones(spark, tmp_path, monkeypatch):
    num_files = spark.sparkContext.defaultParallelism
    for index in range(num_files):
        add_file(
            tmp_path, "transaction_files", uploads("n" + "\n7" * index, first_id=index)
        )
    files_df = read_table(spark, str(tmp_path), "transaction_files")
    unshuffled_df = csv_files.split_numbered_lines(files_df)
    monkeypatch.setattr(csv_files, "OVERSIZED_BYTES", num_files)
    partly_shuffled_df = csv_files.split_numbered_lines(files_df)
    assert [
        get_physical_plan(df).count("Exchange")
        for df in (unshuffled_df, partly_shuffled_df)
    ] == [0, 1]
    assert collect_sorted_rows(unshuffled_df) == collect_sorted_rows(partly_shuffled_df)
