"""Card payment schema, and readers for tables and uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.columns import cast_columns, normalize_headers
from lotledger.plans import job
from lotledger.sources.csv_files import (
    OK,
    infer_types,
    split_numbered_lines,
    parse_lines,
)
from lotledger.sources.folders import glob_paths, materialize, resolve_output_folder
from lotledger.sources.inputs import (
    EMPTY_UPLOAD_REASON,
    HIDDEN_UPLOAD_REASON,
    has_table,
    read_csv,
    read_table,
)
from lotledger.sources.stored import replace_table

TRANSACTIONS_TABLE = "card_transactions"
FEED_TABLE = "card_feed"
FILES_TABLE = "transaction_files"

ID = "id"
MEASURE_COLUMNS = tuple(f"v{index}" for index in range(1, 29))
FEATURES = (*MEASURE_COLUMNS, "amount")
LABEL_COLUMN = "class"
CSV_COLUMNS = {ID: "bigint", **dict.fromkeys(FEATURES, "double"), LABEL_COLUMN: "int"}

# Ids are not unique across uploads, so rows are keyed by file and line number.
LINE_KEY = ("file_id", "line_no")
SCORE_PREFIX = "fraud_"


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled payments (class 1 is fraud). ``data_dir`` may also be a single CSV file."""
    if data_dir.lower().endswith(".csv"):
        payments = read_csv(spark, data_dir, inferSchema=False)
    else:
        payments = read_table(spark, data_dir, TRANSACTIONS_TABLE, inferSchema=False)
    return cast_columns(normalize_headers(payments), CSV_COLUMNS)


def materialize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions for multi-pass jobs, materializing CSV input so it is parsed only once."""
    payments = read_transactions(spark, data_dir).select(*CSV_COLUMNS)
    is_parquet = glob_paths(spark, f"{data_dir}/{TRANSACTIONS_TABLE}.parquet")
    return payments if is_parquet else materialize(payments)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new payments, deduplicated by id. The label is null until it has been confirmed."""
    payments = normalize_headers(read_table(spark, data_dir, FEED_TABLE))
    return cast_columns(payments, CSV_COLUMNS).dropDuplicates([ID])


def parse_transaction_files(files: DataFrame) -> DataFrame:
    """Parse each uploaded line, returning its ``status`` and, if that is ``ok``, its values."""
    has_valid_id_and_label = F.isnotnull(ID) & F.col(LABEL_COLUMN).isin(0, 1)
    return parse_lines(
        split_numbered_lines(files), CSV_COLUMNS, accept=has_valid_id_and_label
    )


def read_uploaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from the uploaded CSV files. Features may be null; duplicates are kept."""
    lines = parse_transaction_files(read_table(spark, data_dir, FILES_TABLE))
    return lines.filter(F.col("status") == OK).select(*LINE_KEY, *CSV_COLUMNS)


def read_uploads_or_transactions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return payments and their key columns from the uploads, falling back to the transactions."""
    if has_table(spark, data_dir, FILES_TABLE):
        return read_uploaded_transactions(spark, data_dir), list(LINE_KEY)
    return read_transactions(spark, data_dir), [ID]


@job
def transactions_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded CSV files into a typed table, quarantining invalid lines with their raw text.

    Both are written in one pass, partitioned by status: ``status=ok`` is the typed table, and the
    other partitions hold quarantined lines by rejection reason. Empty and hidden files are listed
    in ``refused_transaction_files``. Returns every line's status and values.
    """
    folder = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, FILES_TABLE)
    is_hidden = F.isnull("content")
    reject_reason = (
        F.when(is_hidden, HIDDEN_UPLOAD_REASON)
        .otherwise(EMPTY_UPLOAD_REASON)
        .alias("refusal")
    )
    empty_content = F.lit("").cast(files.schema["content"].dataType)
    rejected_files = files.filter(
        is_hidden | (F.col("content") == empty_content)
    ).select("*", reject_reason)
    replace_table(rejected_files.drop("content"), f"{folder}/refused_{FILES_TABLE}")

    lines = parse_transaction_files(files)
    output_df = lines.withColumn("line", F.when(F.col("status") != OK, F.col("line")))
    stored = replace_table(output_df, f"{folder}/transactions", partition_by=["status"])
    return stored.select(*LINE_KEY, "status", *CSV_COLUMNS)


@job
def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all uploaded lines and report the supporting statistics."""
    return infer_types(read_table(spark, data_dir, FILES_TABLE), len(CSV_COLUMNS), ID)
