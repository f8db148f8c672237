"""Append-only Parquet tables with declared column types and a primary key."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.constraints import TableSpec, find_type_violations
from lotledger.session import create_empty_df
from lotledger.sources import folders
from lotledger.sources.catalog import create_namespace, register_external_table


class TypedTable:
    """A table defined by ``spec`` and stored at ``<folder>/<spec.name>``.

    Inserts skip existing keys, so a failed load can be retried safely.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self.path = f"{folder}/{spec.name}"

    def read(self) -> DataFrame:
        """Read the current snapshot. Later appends don't affect the returned DataFrame."""
        if not folders.glob_paths(self.spark, self.path):
            return create_empty_df(self.spark, self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(self.path)

    def declare(self, namespace: str) -> None:
        """Register the table and its schema in the catalog, creating the namespace if needed."""
        create_namespace(self.spark, namespace, f"{self.folder}/{namespace}.db")
        register_external_table(
            self.spark, f"{namespace}.{self.spec.name}", self.spec.columns, self.path
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without validation. They must be new and match the table's schema."""
        df.select(*self.spec.columns).write.mode("append").parquet(self.path)

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows with new primary keys. ``df`` must match the schema and be unique by key."""
        self.append(df.join(self.read(), self.spec.primary_key, "left_anti"))

    def insert_if_all_fit(self, df: DataFrame) -> DataFrame:
        """Insert the rows only if there are no type violations, and return any violations found."""
        violations = folders.materialize(find_type_violations(df, self.spec))
        if violations.isEmpty():
            self.insert_new(df.select(self.spec.converted()))
        return violations

    def insert_forced(self, df: DataFrame) -> None:
        """Truncate and clamp values to fit the column types, then deduplicate and insert."""
        self.insert_new(df.select(self.spec.forced()).distinct())
