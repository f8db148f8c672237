"""Direct file I/O from Spark tasks, for formats that Spark has no writer for.

Files are opened with PyArrow, which supports mounted directories, HDFS and common object stores.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.session import register_pickle_by_value
from lotledger.sources.folders import materialize, qualify_path

# A file's content as byte chunks, plus metadata for its manifest entry.
OutputFile = tuple[Iterable[bytes], dict[str, object]]

register_pickle_by_value(__name__)


def write_from_tasks(
    df: DataFrame,
    folder: str,
    suffix: str,
    generate_files: Callable[[Iterator[pa.RecordBatch]], Iterator[OutputFile]],
    manifest_schema: str = "file string",
) -> DataFrame:
    """Write the files generated from each partition to a new directory, and return a manifest.

    File names sort by partition, then by creation order.

    An abandoned task attempt may still be writing. Each attempt therefore writes uniquely named
    files to a hidden staging directory, and a second job commits only those of successful attempts.
    """
    folder = qualify_path(df.sparkSession, folder)
    staging_dir = f"_attempts-{uuid.uuid4().hex}"
    schema = StructType.fromDDL(f"draft string, {manifest_schema}")
    arrow_schema = to_arrow_schema(schema)

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, (chunks, metadata) in enumerate(generate_files(batches)):
            temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
            write_file(f"{folder}/{temp_path}", chunks)
            name = f"part-{TaskContext.get().partitionId():07d}-{index:06d}{suffix}"
            yield pa.RecordBatch.from_pylist(
                [{"draft": temp_path, "file": name, **metadata}], arrow_schema
            )

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs, root = _resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            target = f"{root}/{entry['file']}"
            if task_fs.get_file_info(target).type == FileType.NotFound:
                task_fs.move(f"{root}/{entry['draft']}", target)
        return iter(())

    fs, staging_path = _resolve_filesystem(f"{folder}/{staging_dir}")
    fs.create_dir(staging_path)
    manifest_df = materialize(df.mapInArrow(stage_files, schema))
    manifest_df.mapInArrow(commit_files, "file string").write.format("noop").mode(
        "append"
    ).save()
    with suppress(OSError):
        fs.delete_dir(staging_path)
    return manifest_df.drop("draft")


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write byte chunks to a file. The parent directory must already exist."""
    fs, target = _resolve_filesystem(path)
    with fs.open_output_stream(target, compression=None, buffer_size=2**20) as file:
        for chunk in chunks:
            file.write(chunk)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, source = _resolve_filesystem(path)
    return fs.open_input_file(source)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:/*", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
