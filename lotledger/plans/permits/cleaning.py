"""Clean the raw export for staging: cast, flag mismatches, filter by year and deduplicate.

Cleaning takes one scan and one shuffle, keyed on the permit number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import is_in_year_range, parse_timestamp
from lotledger.functions.numbers import (
    nan_to_null,
    plain_digits,
    respell_code,
    whole_number,
)
from lotledger.operators.columns import cast_columns, normalize_headers, require_columns
from lotledger.operators.ranking import keep_last
from lotledger.plans import job
from lotledger.plans.permits.export import (
    CENSUS_CODES,
    EXPORT_COLUMNS,
    EXPORT_TABLE,
    HEADER_ALIASES,
    PERMIT_DATES,
    COLUMN_RENAMES,
    STAGING_COLUMNS,
    STAGING_TABLE,
    UNIT_COUNTS,
    UPDATE_COLUMNS,
    UPDATES_TABLE,
    INTEGER_COLUMNS,
)
from lotledger.sources.catalog import Database, replace_named_table
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.inputs import read_table
from lotledger.sources.stored import replace_table

FIRST_YEAR = 2012


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export, one row per exported record."""
    return read_records(spark, data_dir, EXPORT_TABLE)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the permit office's updates, which are full records and may include duplicates."""
    return cast_columns(read_records(spark, data_dir, UPDATES_TABLE), UPDATE_COLUMNS)


def read_records(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read permit records and conform them to the export schema. Census codes may stay strings."""
    raw = read_table(spark, data_dir, table_name, multiLine=True, inferSchema=False)
    records = normalize_headers(raw).withColumnsRenamed(HEADER_ALIASES)
    string_codes = [code for code in CENSUS_CODES if (code, "string") in records.dtypes]
    typed = cast_columns(
        records, EXPORT_COLUMNS | dict.fromkeys(string_codes, "string")
    )
    return typed.withColumns({code: respell_code(F.col(code)) for code in string_codes})


def net_units_discrepancy() -> Column:
    """Return ``net - (new - demolished)`` units, or null if any of the three counts is missing."""
    new, demolished, net = (F.col(name).cast("bigint") for name in UNIT_COUNTS)
    return net - (new - demolished)


def filter_recent_records(
    records: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Keep export or update records issued in or after ``first_year``, dropping undated ones."""
    return records.filter(is_in_year_range(parse_timestamp("issued_date"), first_year))


def standardize_records(records: DataFrame) -> DataFrame:
    """Apply staging names, parse dates, format census codes as strings and flag unit mismatches.

    NaN becomes null. Integer columns are not cast here, so each target can apply its own
    narrowing rules.
    """
    dtypes = dict(records.dtypes)
    expressions = {
        name: nan_to_null(name) for name, dtype in dtypes.items() if dtype == "double"
    }
    expressions |= {
        name: plain_digits(F.col(name))
        for name in CENSUS_CODES
        if dtypes[name] != "string"
    }
    expressions |= {name: parse_timestamp(name) for name in PERMIT_DATES}
    expressions["unit_mismatch"] = ~net_units_discrepancy().eqNullSafe(0)
    return records.withColumns(expressions).withColumnsRenamed(COLUMN_RENAMES)


def get_latest_permits(
    records: DataFrame,
    order_by: Sequence[str] = ("objectid",),
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return the latest standardized record per permit, by ``order_by`` (file order by default).

    The year filter runs first, so an old or undated revision never supersedes a recent record.
    """
    return standardize_records(
        keep_last(
            filter_recent_records(records, first_year), ["permit_number"], order_by
        )
    )


def build_staged_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`get_latest_permits` to the export. Spark prunes unused columns from the scan."""
    return get_latest_permits(read_export(spark, data_dir))


def select_staging_columns(
    records: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select the 40 staging columns from standardized records, followed by ``extra_columns``."""
    integer_casts = {name: whole_number(F.col(name)) for name in INTEGER_COLUMNS}
    return records.withColumns(integer_casts).select(*STAGING_COLUMNS, *extra_columns)


def validate_integer_columns(records: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job if an integer column holds a non-integer value.

    The check is embedded in ``issued_date``, which cleaning evaluates for every record. It
    therefore needs no extra pass and also covers the records and columns that cleaning drops.
    """
    issued_date = F.col("issued_date")
    for name in INTEGER_COLUMNS:
        value = nan_to_null(name)
        error = F.raise_error(
            F.concat(F.lit(f"{name} must be a whole number, not "), value)
        )
        issued_date = F.when(
            value.isNotNull() & whole_number(value).isNull(), error
        ).otherwise(issued_date)
    return records.withColumn("issued_date", issued_date)


def clean_export(
    export: DataFrame,
    order_by: Sequence[str] = ("objectid",),
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Build the staging table. Fails on missing columns or fractional values in integer columns."""
    require_columns(export, EXPORT_COLUMNS)
    return select_staging_columns(
        get_latest_permits(validate_integer_columns(export), order_by, first_year)
    )


@job
def clean_permits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Clean the raw export and replace the stored staging table with the result."""
    cleaned = clean_export(read_export(spark, data_dir), first_year=first_year)
    return replace_table(
        cleaned, f"{resolve_output_folder(spark, output_dir)}/{STAGING_TABLE}"
    )


@job
def staging_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = STAGING_TABLE,
    database: Database | None = None,
) -> DataFrame:
    """Replace the staging table for SQL users, in ``database`` if given or else in the catalog.

    Returns each permit's identifying columns, read back from the table to show what was written.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/{STAGING_TABLE}"
    cleaned = clean_export(read_export(spark, data_dir))
    return replace_named_table(
        cleaned, table, "permit_number", folder, database
    ).select(
        "permit_number",
        "permit_stage",
        "project_address",
        "neighborhood",
        "permit_issued_date",
        "permit_final_date",
        "net_units_permitted",
        "latitude",
    )
