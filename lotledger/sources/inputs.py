"""Locate and read a job's input tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.session import create_local_df
from lotledger.sources import folders
from lotledger.sources.stored import VersionedFolder

HIDDEN_UPLOAD_REASON = "not opened: its name marks it as hidden or unfinished"
EMPTY_UPLOAD_REASON = "unreadable: the file is empty"

_IDS_PER_MILLISECOND = 2**21
# File names that Spark's file source treats as hidden or still being written.
_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"


def locate_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return the format and path of the input table ``name``.

    It may be ``name.parquet``, ``name.csv``, a versioned table ``name`` written by a job, or a
    directory ``name`` of uploaded files.
    """
    base_path = f"{data_dir.rstrip('/')}/{name}"
    for fmt in ("parquet", "csv"):
        if folders.glob_paths(spark, f"{base_path}.{fmt}"):
            return fmt, f"{base_path}.{fmt}"
    if latest := VersionedFolder(spark, base_path).newest():
        return "stored", latest.path
    if folders.glob_paths(spark, base_path):
        return "uploads", base_path
    raise FileNotFoundError(f"No {name}.parquet, {name}.csv or {name}/ in {data_dir}")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir`` in any supported format."""
    return bool(
        folders.glob_paths(spark, f"{data_dir.rstrip('/')}/{name}{{,.parquet,.csv}}")
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, **csv_options: object
) -> DataFrame:
    """Read an input table from ``data_dir``, detecting its format."""
    fmt, path = locate_table(spark, data_dir, name)
    if fmt == "csv":
        return read_csv(spark, path, **csv_options)
    return read_uploads(spark, path) if fmt == "uploads" else spark.read.parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options: object
) -> DataFrame:
    """Read well-formed CSV with a header. Without a schema, inference costs one extra pass."""
    defaults = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "inferSchema": schema is None,
    }
    return spark.read.options(**defaults | options).csv(path, schema)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per uploaded file; see :func:`as_uploads` and :func:`list_skipped_uploads`."""
    uploads = as_uploads(spark.read.format("binaryFile").load(folder))
    uploads = uploads.union(list_skipped_uploads(spark, folder))
    validate_unique_file_ids(uploads)
    return uploads


def validate_unique_file_ids(uploads: DataFrame) -> None:
    """Raise ``ValueError`` on a rare ID collision between files modified at the same time."""
    id_counts = uploads.groupBy("file_id").agg(
        F.min("file_name"), F.count("*").alias("files")
    )
    if collision := id_counts.filter(F.col("files") > 1).first():
        raise ValueError(
            f"{collision[1]} gets the same id as another upload; rename it"
        )


def as_uploads(files: DataFrame) -> DataFrame:
    """Convert Spark's ``binaryFile`` rows to ``(file_id, file_name, content)``.

    The ID combines the modification time in milliseconds with a hash of the file name, so IDs
    follow upload order and remain stable when other files are added or removed.
    """
    name = F.substring_index("path", "/", -1)
    file_id = _file_id(name, F.unix_millis("modificationTime"))
    return files.select(file_id, name.alias("file_name"), "content")


def list_skipped_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that Spark's file source silently skips, so that jobs can reject them.

    Empty files have empty content. Hidden files are not opened and have null content.
    """
    loaded_df = spark.read.format("binaryFile").load(folder)
    hidden_files = folders.describe_files(spark, f"{folder}/{_HIDDEN_FILES_GLOB}")
    skipped = {name: (name, mtime, None) for name, _, mtime in hidden_files}
    if len(loaded_df._jdf.inputFiles()) > loaded_df.count():
        listing = folders.describe_files(spark, f"{folder}/*")
        skipped = {
            name: (name, mtime, b"") for name, size, mtime in listing if not size
        } | skipped
    files = create_local_df(
        spark, skipped.values(), "file_name string, changed bigint, content binary"
    )
    files = files.join(
        as_uploads(loaded_df).select("file_name"), "file_name", "left_anti"
    )
    return files.select(
        _file_id(F.col("file_name"), F.col("changed")), "file_name", "content"
    )


def fingerprint_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    _, path = locate_table(spark, data_dir, name)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(F.zeroifnull(digest))).first()[0]


def _file_id(name: Column, mtime: Column) -> Column:
    # Object store timestamps have one-second precision, so hash over the whole second's ID range.
    id_range = F.when(mtime % 1000 == 0, 1000).otherwise(1) * _IDS_PER_MILLISECOND
    return (mtime * _IDS_PER_MILLISECOND + F.pmod(F.xxhash64(name), id_range)).alias(
        "file_id"
    )
