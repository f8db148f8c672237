"""Test that no rows are lost or duplicated when tasks fail partway and are retried."""

from pathlib import Path

from pyspark import TaskContext

from lotledger.operators.numbering import with_row_numbers
from lotledger.sources.workbook_writer import read_workbooks, write_workbooks
from tests.helpers import collect_sorted_rows

ROW_COUNT = 60_000


def make_ids_with_task_retry(spark):
    """Return a DataFrame of IDs whose tasks each fail once.

    The first attempt emits all but the first batch in reverse order before failing. The retry
    emits every batch in order.
    """

    def fail_first_attempt(batches):
        batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from batches[:0:-1]
            raise RuntimeError("failure made up for the test")
        yield from batches

    return spark.range(ROW_COUNT, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_row_numbers_are_contiguous_and_stable_after_task_retry(spark):
    numbered_df = with_row_numbers(make_ids_with_task_retry(spark), "n", first=0)
    expected = [(n,) for n in range(ROW_COUNT)]
    assert (
        collect_sorted_rows(numbered_df, "n")
        == collect_sorted_rows(numbered_df, "id")
        == expected
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        numbered_df.repartition(3)
    )


def test_export_discards_files_from_failed_attempts(spark, output_dir):
    df = make_ids_with_task_retry(spark)
    folder = write_workbooks(df, output_dir, rows_per_file=5000)
    assert len(list(Path(folder).glob("*.xlsx"))) == ROW_COUNT / 5000
    assert collect_sorted_rows(read_workbooks(spark, output_dir, df.schema)) == [
        (n,) for n in range(ROW_COUNT)
    ]
