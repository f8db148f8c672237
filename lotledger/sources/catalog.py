"""Utilities for named tables in the Spark catalog or a JDBC database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lotledger.functions.text import quoted
from lotledger.sources.folders import make_folder, qualify_path
from lotledger.sources.stored import StoredTable

INSERT_BATCH_ROWS = 5000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds the credentials and is excluded from the repr.

    ``connections`` is the maximum number of concurrent connections per write.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a catalog namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_name(namespace)} {_location_clause(spark, location)}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {_name(name)}")


def register_external_table(
    spark: SparkSession, name: str, columns: Mapping[str, DataType], location: str
) -> None:
    """Register a Parquet directory as the external table ``name``, replacing any prior definition.

    The table exposes the data already in the directory, and dropping it does not delete that data.
    """
    columns_ddl = ", ".join(
        f"{quoted(c)} {dtype.simpleString()}" for c, dtype in columns.items()
    )
    make_folder(spark, location)
    drop_table(spark, name)
    spark.sql(
        f"CREATE TABLE {_name(name)} ({columns_ddl}) USING parquet {_location_clause(spark, location)}"
    )


def replace_named_table(
    df: DataFrame, name: str, key: str, folder: str, database: Database | None = None
) -> DataFrame:
    """Overwrite a table's data and schema, then read it back. ``key`` must be a numeric column.

    The data is staged in ``folder`` first, so the old table stays available until the new data is
    fully computed. Without a database, the catalog table is then pointed at the staged files. A
    database table is dropped and reloaded, so it is incomplete until the load succeeds.
    """
    spark = df.sparkSession
    staged = StoredTable(spark, folder, df.schema)
    staged.replace(df)
    if database:
        return _copy_to_database(staged.read(), name, key, database)
    register_external_table(
        spark, name, {f.name: f.dataType for f in df.schema}, staged.latest()
    )
    return spark.table(_name(name))


def _copy_to_database(
    df: DataFrame, name: str, key: str, database: Database
) -> DataFrame:
    options = {
        "batchsize": str(INSERT_BATCH_ROWS),
        "numPartitions": str(database.connections),
    }
    options |= database.properties
    expected_count, min_key, max_key = df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    df.write.jdbc(database.url, name, "overwrite", options)
    partitioning = {
        "partitionColumn": key,
        "lowerBound": min_key or 0,
        "upperBound": max_key or 0,
    }
    reader = df.sparkSession.read.options(preferTimestampNTZ=True, **partitioning)
    loaded_df = reader.jdbc(database.url, name, properties=options)
    # If an executor is lost just after a commit, the task is retried and inserts duplicate rows.
    if (actual_count := loaded_df.count()) != expected_count:
        raise RuntimeError(
            f"{name} has {actual_count} rows instead of {expected_count}; load it again"
        )
    return loaded_df


def _name(identifier: str) -> str:
    return ".".join(quoted(part) for part in identifier.split("."))


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with a fully qualified path.

    The catalog would resolve a relative path against its own directory.
    """
    escaped = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
