"""The persisted staging table: exports overwrite it and updates are upserted into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.plans.permits.cleaning import (
    clean_export,
    read_export,
    read_updates,
    filter_recent_records,
    validate_integer_columns,
    select_staging_columns,
    standardize_records,
)
from lotledger.plans.permits.export import (
    EXPORT_TABLE,
    STAGING_SCHEMA,
    STAGING_TABLE,
    UPDATES_TABLE,
)
from lotledger.sources.inputs import fingerprint_table, has_table
from lotledger.sources.stored import KeyedTable, VersionedFolder


class StagingTable(KeyedTable):
    """Table of cleaned permits, shared by all jobs that use the same output folder.

    In addition to the 40 staging columns, a permit written by an update has an ``update_id`` and
    an ``action`` (``inserted`` or ``updated``). Both are null for all other permits.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"{STAGING_SCHEMA}, update_id bigint, action string"
        path = f"{output_dir}/{STAGING_TABLE}"
        super().__init__(spark, path, schema, ["permit_number"], "update_id")

    def load_export(self, data_dir: str, again: bool = False) -> None:
        """Overwrite the table with the export in ``data_dir`` if it is new or ``again`` is set."""
        if (label := get_new_export_fingerprint(self, data_dir)) or again:
            self.replace(clean_export(read_export(self.spark, data_dir)), label)

    def merge_updates(self, data_dir: str) -> None:
        """Clean and upsert updates from ``data_dir``, keeping the highest update ID per permit."""
        updates_df = filter_recent_records(
            validate_integer_columns(read_updates(self.spark, data_dir))
        )
        changes_df = self.changes(
            select_staging_columns(standardize_records(updates_df), "update_id")
        )
        action = F.when(F.isnull("previous"), "inserted").otherwise("updated")
        self.apply(
            changes_df.withColumn("action", action), label_with_updates(self, data_dir)
        )

    def permits(self) -> DataFrame:
        """Read the 40 staging columns from the latest version. Raises if the table is missing."""
        if not self.newest():
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return self.read().drop("update_id", "action")


def get_new_export_fingerprint(target: VersionedFolder, data_dir: str) -> str | None:
    """Return the export's fingerprint, or None if ``target`` was already loaded from that export.

    Every output derived from an export has its label prefixed with that fingerprint. Also returns
    None if ``target`` exists and ``data_dir`` contains only updates.
    """
    latest_version = target.newest()
    if latest_version and not has_table(target.spark, data_dir, EXPORT_TABLE):
        return None
    label = fingerprint_table(target.spark, data_dir, EXPORT_TABLE)
    return (
        None
        if latest_version and latest_version.label.partition("-")[0] == label
        else label
    )


def label_with_updates(target: VersionedFolder, data_dir: str) -> str:
    """Return the version label for ``target`` after merging the updates in ``data_dir``."""
    export_fingerprint = target.newest().label.partition("-")[0]
    return f"{export_fingerprint}-{fingerprint_table(target.spark, data_dir, UPDATES_TABLE)}"
