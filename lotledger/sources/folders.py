"""Hadoop file system utilities and storage for intermediate results.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, never to
an executor's local disk, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_PROPERTY = "lotledger.scratch"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lotledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the qualified ``output_dir``, defaulting to a new path under the shared directory."""
    if output_dir:
        return qualify_path(spark, output_dir)
    return f"{get_shared_folder(spark)}/lotledger-output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back to avoid recomputation.

    Downstream steps benefit from column pruning, and Spark plans joins using the table's actual
    size. The table is deleted when the application or the enclosing :func:`scratch_scope` ends.
    """
    spark = df.sparkSession
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    path = f"{scratch_dir or get_shared_folder(spark)}/lotledger-scratch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if not scratch_dir:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this scope on exit, so long-running streams don't leak them."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    scratch_dir = f"{get_shared_folder(spark)}/lotledger-scratch-{uuid.uuid4().hex}"
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)
        fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, preserving partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class _LazyPaths(Sequence[str]):
    """The paths in a file listing, each fetched lazily from the JVM on access."""

    def __init__(self, entries):
        self.entries, self.size = entries, len(entries)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, index: int) -> str:
        return self.entries[index].getPath().toString()


def glob_paths(spark: SparkSession, pattern: str) -> Sequence[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return _LazyPaths(fs.globStatus(hadoop_path) or ())


def describe_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int, int]]:
    """Yield the name, size and modification time (epoch ms) of each file matching a pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        if status.isFile():
            yield status.getPath().getName(), status.getLen(), status.getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
