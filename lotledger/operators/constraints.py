"""Table specifications and database-style constraint checks.

Parquet enforces neither narrow types nor keys. Each check returns its violations, so a load can
abort and report the cause. String keys are compared case-insensitively.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType

from lotledger.functions import narrowing
from lotledger.functions.text import case_insensitive_columns
from lotledger.operators.joins import join_lookup


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, column types and keys.

    For each table in ``parents``, the column named after its primary key is a foreign key.
    """

    name: str
    columns: Mapping[str, DataType]
    primary_key: str
    unique: tuple[str, ...] = ()
    parents: tuple["TableSpec", ...] = ()

    @property
    def schema(self) -> StructType:
        """The DataFrame schema, with VARCHAR mapped to ``StringType``."""
        return StructType(
            [
                StructField(
                    name, StringType() if isinstance(dtype, VarcharType) else dtype
                )
                for name, dtype in self.columns.items()
            ]
        )

    def converted(self, names: Iterable[str] | None = None) -> list[Column]:
        """Cast to the declared types. Out-of-range numbers become null; strings aren't truncated."""
        return self._apply(narrowing.convert, names)

    def forced(self, names: Iterable[str] | None = None) -> list[Column]:
        """Cast to the declared types, truncating strings and clamping numbers to fit."""
        return self._apply(narrowing.force, names)

    def misfit_count(self, names: Iterable[str] | None = None) -> Column:
        """Count the values in each row that don't fit their declared type."""
        return sum(
            is_invalid.cast("int")
            for is_invalid in self._apply(narrowing.misfit, names)
        )

    def _apply(
        self, func: Callable[[Column, DataType], Column], names: Iterable[str] | None
    ) -> list[Column]:
        return [
            func(F.col(name), self.columns[name]).alias(name)
            for name in names or self.columns
        ]


def find_type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per type violation, with the string length or numeric value."""
    violations = []
    for name, dtype in spec.columns.items():
        value = F.col(name)
        is_text = isinstance(dtype, VarcharType)
        violation = F.struct(
            F.lit(name).alias("column_name"),
            F.lit("too_long" if is_text else "out_of_range").alias("problem"),
            (F.length(value) if is_text else F.lit(None))
            .cast("int")
            .alias("text_length"),
            (F.lit(None) if is_text else value).cast("double").alias("number_value"),
        )
        violations.append(F.when(narrowing.misfit(value, dtype), violation))
    invalid_df = df.filter(spec.misfit_count() > 0)
    return invalid_df.select(
        spec.primary_key, F.inline(F.array_compact(F.array(*violations)))
    )


def find_primary_key_violations(
    df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return null or duplicate keys with their row counts and any extra aggregates."""
    counts_df = _count_by(df, [key], *extra_aggs)
    violation = F.when(F.isnull(key), "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    flagged_df = counts_df.select(
        key, violation.alias("violation"), *counts_df.columns[1:]
    )
    return flagged_df.dropna(subset="violation")


def find_unique_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys, lowercased, with row counts. Keys containing a null are ignored."""
    return _count_by(df.dropna(subset=list(keys)), keys, *extra_aggs).filter(
        F.col("row_count") > 1
    )


def find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent row. Keys containing a null are ignored."""
    join_keys = [f"_key_{i}" for i in range(len(keys))]
    parent_keys_df = (
        parent_df.select(case_insensitive_columns(parent_df, keys))
        .toDF(*join_keys)
        .distinct()
    )
    non_null_df = child_df.dropna(subset=list(keys))
    keyed_df = non_null_df.withColumns(
        dict(zip(join_keys, case_insensitive_columns(child_df, keys)))
    )
    return join_lookup(keyed_df, parent_keys_df, join_keys, "left_anti").drop(
        *join_keys
    )


def count_key_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return ``(table_name, rule, violations)`` for each violated key constraint in the tables."""
    violation_dfs = []
    for spec, df in tables.items():
        violations_by_rule = {
            "primary key": find_primary_key_violations(df, spec.primary_key)
        }
        if spec.unique:
            violations_by_rule["unique key"] = find_unique_violations(df, spec.unique)
        for parent in spec.parents:
            foreign_keys_df = df.select(parent.primary_key).dropna().distinct()
            orphans_df = foreign_keys_df.join(
                tables[parent], parent.primary_key, "left_anti"
            )
            violations_by_rule[f"foreign key to {parent.name}"] = orphans_df
        violation_dfs += [
            rule_df.select(
                F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule")
            )
            for rule, rule_df in violations_by_rule.items()
        ]
    union_df = reduce(DataFrame.unionByName, violation_dfs)
    return union_df.groupBy("table_name", "rule").agg(F.count("*").alias("violations"))


def _count_by(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    group_keys = [
        key.alias(name) for key, name in zip(case_insensitive_columns(df, keys), keys)
    ]
    return df.groupBy(group_keys).agg(F.count("*").alias("row_count"), *extra_aggs)
