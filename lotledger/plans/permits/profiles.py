"""Data profiling jobs for the raw export, before cleaning."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import parse_timestamp
from lotledger.functions.text import case_insensitive_columns, quoted
from lotledger.operators import profiling
from lotledger.operators.ranking import get_head_and_tail
from lotledger.plans import job
from lotledger.plans.fraud.transactions import TRANSACTIONS_TABLE
from lotledger.plans.permits.cleaning import read_export, filter_recent_records
from lotledger.plans.permits.export import EXPORT_TABLE, PERMIT_DATES
from lotledger.session import create_local_df
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.inputs import read_table
from lotledger.sources.stored import replace_table

MAX_MISSING = 1000
PROTECTED_COLUMNS = ("objectid", "permit_number", *PERMIT_DATES)
PREVIEW_COLUMNS = (
    "objectid",
    "permit_number",
    "permit_stage",
    "project_address",
    "issued_date",
    "new_units_permitted",
)
CARDINALITY_KEYS = {
    "approx_permits": ["permit_number"],
    "approx_addresses": ["project_address"],
    "approx_zone_pairs": ["zoning_primary_zone", "zoning_report_zone"],
}
# 2^14 registers estimate a distinct count with a standard error of about 0.8%.
SKETCH_REGISTER_BITS = 14


@job
def profile_schema(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (EXPORT_TABLE, TRANSACTIONS_TABLE),
) -> DataFrame:
    """Return each input table's shape and the type and non-null count of every column."""

    def summarize_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name, multiLine=name == EXPORT_TABLE)
        return profiling.column_summary(df).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(summarize_table, tables))


@job
def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column of the export."""
    return profiling.describe(read_export(spark, data_dir))


@job
def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures and summarize the valid values in each date column of the export."""
    columns = [*PERMIT_DATES, "expiration_date", "most_recent_inspection_date"]
    return profiling.describe_dates(read_export(spark, data_dir), columns)


@job
def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the export's columns by missing values. Unparseable permit dates count as missing."""
    parsed_dates = {name: parse_timestamp(name) for name in PERMIT_DATES}
    return profiling.rank_missing(
        read_export(spark, data_dir).withColumns(parsed_dates)
    )


@job
def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every column of the export as a candidate key."""
    return profiling.uniqueness(read_export(spark, data_dir))


@job
def preview_rows(
    spark: SparkSession, data_dir: str, count: int = 5, table: str = EXPORT_TABLE
) -> DataFrame:
    """Return the first and last rows of a table, ordered by its first column.

    For the export, only the columns that identify a permit are selected.
    """
    if table == EXPORT_TABLE:
        df = read_export(spark, data_dir).select(*PREVIEW_COLUMNS)
    else:
        df = read_table(spark, data_dir, table)
    return get_head_and_tail(df, [quoted(df.columns[0])], count)


@job
def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_missing: int = MAX_MISSING,
    protect: Sequence[str] = PROTECTED_COLUMNS,
) -> DataFrame:
    """Write the export without columns missing over ``max_missing`` values; list those kept."""
    export_df = read_export(spark, data_dir)
    columns_df = profiling.find_dense_columns(export_df, max_missing, protect)
    dense_df = export_df.select(
        [quoted(row.column_name) for row in columns_df.collect()]
    )
    replace_table(dense_df, f"{resolve_output_folder(spark, output_dir)}/permits_dense")
    return columns_df


@job
def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct permits, addresses and zone pairs per issue year and overall (``all``).

    A single pass builds HyperLogLog sketches per year, which are merged for the overall estimates.
    """
    recent_df = filter_recent_records(read_export(spark, data_dir))
    sketches = []
    for name, columns in CARDINALITY_KEYS.items():
        has_null = reduce(operator.or_, map(F.isnull, columns))
        key_hash = F.when(
            ~has_null, F.xxhash64(*case_insensitive_columns(recent_df, columns))
        )
        sketches.append(F.hll_sketch_agg(key_hash, SKETCH_REGISTER_BITS).alias(name))
    year = F.year(parse_timestamp("issued_date")).cast("string").alias("year")
    yearly_df = recent_df.groupBy(year).agg(F.count("*").alias("row_count"), *sketches)
    exploded_df = yearly_df.withColumn(
        "period", F.explode(F.array("year", F.lit("all")))
    )
    default_total_df = create_local_df(
        spark, [("all", 0)], "period string, row_count bigint"
    )
    by_period = exploded_df.unionByName(
        default_total_df, allowMissingColumns=True
    ).groupBy("period")
    return by_period.agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in CARDINALITY_KEYS
        ),
    )


@job
def approx_hot_addresses(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys: addresses frequent enough in the export to cause join skew."""
    address = F.lower("project_address").alias("project_address")
    addresses_df = read_export(spark, data_dir).select(address)
    frequent_df = profiling.find_frequent_values(
        addresses_df, "project_address", min_share
    )
    return frequent_df.withColumnRenamed("row_count", "approx_rows")
