"""Versioned Parquet tables with atomic overwrites and upserts.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker
exists. A failed write therefore leaves the table unchanged, and a job can read a table while
writing its next version. Nothing is ever deleted.

A write can have a label, such as a micro-batch ID. Repeating the latest label is a no-op, which
makes job restarts and batch replays idempotent. Concurrent writers are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.operators.joins import (
    estimate_size_bytes,
    join_null_safe,
    prefilter_by_keys,
)
from lotledger.operators.ranking import keep_last
from lotledger.session import create_empty_df
from lotledger.sources import folders

COMMIT_MARKER = "_PUBLISHED"
FULL = "full"
CHANGES = "changes"
# Kind prefix for compacted versions: "since<N>" supersedes all changes from version N onward.
SINCE = "since"
COMPACT_AFTER = 32


class Version(NamedTuple):
    """Metadata for a committed version directory."""

    number: int
    kind: str
    label: str
    path: str

    @property
    def since(self) -> int:
        """The number of the oldest incremental version included in this one."""
        return (
            int(self.kind.removeprefix(SINCE))
            if self.kind.startswith(SINCE)
            else self.number
        )


class VersionedFolder:
    """A directory of numbered versions of an artifact, e.g. a table, export, model or warehouse."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = folders.glob_paths(self.spark, f"{self.path}/*/{COMMIT_MARKER}")
        return [
            _version(marker.removesuffix(f"/{COMMIT_MARKER}")) for marker in markers
        ]

    def newest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self._live(), None)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        if not (latest := self.newest()):
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return latest.path

    def is_at(self, label: str | None) -> bool:
        """Return whether the latest committed version has this label."""
        return bool(label and (latest := self.newest()) and latest.label == label)

    def draft(self, label: str | None = None, kind: str = FULL) -> str:
        """Return a unique staging path for the next version. Readers ignore it until committed."""
        number = latest.number + 1 if (latest := self.newest()) else 1
        name = f"{number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        return f"{self.path}/{name}-{label}" if label else f"{self.path}/{name}"

    def publish(self, staging_path: str) -> None:
        """Commit a fully written staging directory as the latest version."""
        folders.touch(self.spark, f"{staging_path}/{COMMIT_MARKER}")

    def _live(self) -> Iterator[Version]:
        """Yield the active versions, newest first. Superseded versions are skipped unchecked."""
        paths = folders.glob_paths(self.spark, f"{self.path}/[0-9]*-*-*")
        index = len(paths)
        while (index := index - 1) >= 0:
            version = _version(paths[index])
            if folders.glob_paths(self.spark, f"{version.path}/{COMMIT_MARKER}"):
                yield version
                if version.kind == FULL:
                    return
                if version.kind != CHANGES:
                    index = bisect_left(
                        paths, version.since, key=lambda p: _version(p).number
                    )


class StoredTable(VersionedFolder):
    """A table written as full snapshots. With a schema, it reads as empty until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        latest = self.newest()
        if latest and latest.kind != FULL:
            raise ValueError(
                f"{self.path} has changes; read it as an appended or keyed table"
            )
        return self._scan([latest] if latest else [])

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if not self.is_at(label):
            self._write(rows, label, FULL)

    def _write(self, rows: DataFrame, label: str | None, kind: str) -> None:
        staging_path = self.draft(label, kind)
        rows.write.partitionBy(self.partition_by).parquet(staging_path)
        self.publish(staging_path)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if versions:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*(version.path for version in versions))
        if self.schema:
            return create_empty_df(self.spark, self.schema)
        raise FileNotFoundError(f"Nothing has been published in {self.path}")


class AppendedTable(StoredTable):
    """A table that supports atomic batch appends.

    Once it has ``compact_after`` active versions, the newest are compacted into one. An older
    version is included only if it is at most twice their combined size. Small batches therefore
    never rewrite a large table, and each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(spark, path, schema)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._rows(list(self._live()))

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append a batch of rows, compacting the table if needed."""
        if not self.is_at(label):
            self._write(rows, label, CHANGES)
        if len(active_versions := list(self._live())) >= self.compact_after:
            self._compact(active_versions, label)

    def _compact(self, versions: Sequence[Version], label: str | None) -> None:
        sizes = [estimate_size_bytes(self._scan([version])) for version in versions]
        count = 1
        while count < len(versions) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        if count > 1:
            kind = (
                FULL
                if count == len(versions)
                else f"{SINCE}{versions[count - 1].since}"
            )
            self._write(self._rows(versions[:count]), label, kind)

    def _rows(self, versions_desc: Sequence[Version]) -> DataFrame:
        return self._scan(versions_desc)


class KeyedTable(AppendedTable):
    """A table that keeps the row with the highest ``revision`` for each key.

    Keys are compared null-safely, and a null revision sorts lowest. An upsert reads only keys and
    revisions, shuffles only the stored rows matching its keys, and writes only the changed rows.
    Files are sorted by key so that Parquet can skip pages that a batch doesn't need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        revision: str,
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(spark, path, schema, compact_after)
        self.keys = list(keys)
        self.revision = revision

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``rows``."""
        versions = list(self._live())
        keys_df = rows.select(self.keys).distinct()
        stored_df = prefilter_by_keys(self._scan(versions), keys_df, self.keys)
        matches = join_null_safe(stored_df, keys_df, self.keys, "left_semi")
        return (
            keep_last(matches, self.keys, [self.revision])
            if len(versions) > 1
            else matches
        )

    def changes(self, rows: DataFrame, previous: Sequence[str] = ()) -> DataFrame:
        """Return the rows that an upsert would insert or update.

        The ``previous`` struct holds the revision and requested columns of the row being replaced,
        and is null for a new key.
        """
        previous_struct = F.struct(self.revision, *previous).alias("previous")
        current_df = self.matching(rows).select(*self.keys, previous_struct)
        incoming_df = keep_last(rows, self.keys, [self.revision])
        prev_revision = F.col("previous")[self.revision]
        joined_df = join_null_safe(incoming_df, current_df, self.keys, "left")
        return joined_df.filter(
            prev_revision.isNull() | (F.col(self.revision) > prev_revision)
        )

    def apply(self, changes: DataFrame, label: str | None = None) -> None:
        """Write changes, which must be unique by key and newer than the current rows."""
        self.append(changes.drop("previous"), label)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert new keys and update older rows. Stale and duplicate rows are ignored."""
        self.apply(self.changes(rows), label)

    def _rows(self, versions_desc: Sequence[Version]) -> DataFrame:
        """Merge versions on read. Only the changes are deduplicated; the base is anti-joined."""
        base_df = self._scan(versions_desc[-1:])
        change_versions = versions_desc[:-1]
        if not change_versions:
            return base_df
        changed_df = self._scan(change_versions)
        unchanged_df = join_null_safe(
            base_df, changed_df.select(self.keys), self.keys, "left_anti"
        )
        if len(change_versions) > 1:
            changed_df = keep_last(changed_df, self.keys, [self.revision])
        return unchanged_df.unionByName(changed_df)

    def _write(self, rows: DataFrame, label: str | None, kind: str) -> None:
        super()._write(rows.sortWithinPartitions(self.keys), label, kind)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


def _version(path: str) -> Version:
    number, kind, _attempt, *label = path.rpartition("/")[2].split("-", 3)
    return Version(int(number), kind, "".join(label), path)
