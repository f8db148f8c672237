"""Read input tables as streams and process them in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.folders import scratch_scope
from lotledger.sources.inputs import as_uploads, locate_table, validate_unique_file_ids

MAX_FILES_PER_BATCH = 10_000
# By default, Spark ignores new files that are over a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table from ``<table_name>.parquet`` (file or directory) or an uploads directory.

    Spark tracks processed files by path, so each new file needs a unique name.
    """
    source_format, path = locate_table(spark, data_dir, table_name)
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    if source_format == "uploads":
        existing_files_df = spark.read.format("binaryFile").load(path)
        validate_unique_file_ids(as_uploads(existing_files_df))
        return as_uploads(
            reader.format("binaryFile").schema(existing_files_df.schema).load(path)
        )
    if source_format != "parquet":
        raise ValueError(f"Only Parquet files and uploads can be streamed, not {path}")
    # A literal path must be a directory, but a glob pattern can also match a single file.
    return reader.schema(spark.read.parquet(path).schema).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )


def process_available(
    stream_df: DataFrame, job_dir: str, batch_handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``batch_handler(batch_df, batch_label)`` on all new data since the checkpoint in ``job_dir``.

    On restart, Spark replays the uncommitted batch with the same rows and label. A handler gets
    exactly-once semantics if it is idempotent, either by labeling its writes or by skipping rows
    that are already stored.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, f"batch{batch_id}")

    query = (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", f"{job_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
