"""Append to tables with narrow column types, using strict validation or lenient coercion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType

from lotledger.operators.constraints import TableSpec
from lotledger.plans import job
from lotledger.plans.permits.cleaning import read_export, read_updates
from lotledger.plans.permits.export import COLUMN_RENAMES
from lotledger.plans.permits.star import DIMENSIONS, DWELLING_UNIT, LOCATION
from lotledger.plans.permits.warehouse import NAMESPACE
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.typed import TypedTable

_EXPORT_NAMES = {
    staging_name: export_name for export_name, staging_name in COLUMN_RENAMES.items()
}
_DECIMAL_COLUMNS = ("community_reporting_area_number", "longitude", "latitude")

# The export's text and decimal columns, with their target types in the strict dimensions.
CHECKED_EXPORT = TableSpec(
    "checked_export",
    {
        "objectid": LongType(),
        **{
            _EXPORT_NAMES.get(name, name): dimension.columns[name]
            for dimension in DIMENSIONS
            for name in dimension.attributes
            if not dimension.lenient and dimension.columns[name] != IntegerType()
        },
    },
    primary_key="objectid",
)
NARROWED_UPDATES = TableSpec(
    "narrowed_updates",
    {
        "update_id": LongType(),
        **{name: DWELLING_UNIT.columns[name] for name in DWELLING_UNIT.attributes},
        **{name: LOCATION.columns[name] for name in _DECIMAL_COLUMNS},
        "warning_count": IntegerType(),
    },
    primary_key="update_id",
)


@job
def strict_load_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List export values that don't fit their warehouse column type. Load the rows if all fit."""
    table = TypedTable(spark, resolve_output_folder(spark, output_dir), CHECKED_EXPORT)
    return table.insert_if_all_fit(read_export(spark, data_dir))


@job
def lenient_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Append updates to a narrowly typed table, truncating or clamping values that don't fit.

    Returns the table contents. ``warning_count`` is the number of coerced values in each row.
    """
    table = TypedTable(
        spark, resolve_output_folder(spark, output_dir), NARROWED_UPDATES
    )
    table.declare(namespace)
    updates_df = read_updates(spark, data_dir).withColumnsRenamed(COLUMN_RENAMES)
    warning_count = NARROWED_UPDATES.misfit_count(
        [*DWELLING_UNIT.attributes, *_DECIMAL_COLUMNS]
    )
    table.insert_forced(updates_df.withColumn("warning_count", warning_count))
    return table.read()
