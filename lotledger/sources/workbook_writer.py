"""Export a DataFrame as a directory of Excel workbooks, written in parallel.

Spark serializes the rows to sheet XML, and each task compresses and writes its own partition.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lotledger.functions.text import quoted
from lotledger.session import register_pickle_by_value
from lotledger.sources import folders, xlsx
from lotledger.sources.stored import VersionedFolder
from lotledger.sources.task_files import OutputFile, write_file, write_from_tasks
from lotledger.sources.workbook_reader import (
    header_names,
    scan_workbooks,
    select_sheet_columns,
)

ROWS_PER_FILE = 250_000

# Numeric cells are doubles, which represent every integer below this limit exactly.
_MAX_EXACT_INTEGER = 2**53
_TEXT_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"
# Characters that must be escaped as XML entities, and those that need an OOXML escape like _x0007_.
_MARKUP = r"[&<>\r]"
_CONTROL = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"
# Cheap pre-check for text that may contain those characters or a literal that looks like an escape.
_ESCAPE_CANDIDATE_PATTERN = r"[&<>_\p{Cntrl}\x{fffe}-\x{ffff}]"

register_pickle_by_value(__name__)


def write_workbooks(
    df: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    label: str | None = None,
) -> str:
    """Overwrite the export at ``path`` and return the directory containing its .xlsx files.

    Each sheet has a header row and no index column. Numbers, dates and booleans become typed cells.
    Null, NaN and empty strings become empty cells. Numbers too large to store exactly become text.
    """
    if not 0 < rows_per_file < xlsx.MAX_SHEET_ROWS:
        raise ValueError(
            f"A sheet holds 1 to {xlsx.MAX_SHEET_ROWS - 1} rows below its header"
        )
    spark = df.sparkSession
    export = VersionedFolder(spark, path)
    if export.is_at(label):
        return export.latest()
    header_cells = "".join(
        _TEXT_START + escape(name) + _TEXT_END for name in df.columns
    )
    header = f"<row>{header_cells}</row>".encode()

    def build_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[OutputFile]:
        row_iter = chain.from_iterable(
            batch[0].to_numpy(zero_copy_only=False) for batch in batches
        )
        for first_row in row_iter:
            yield [
                xlsx.build_workbook(
                    chain([header, first_row], islice(row_iter, rows_per_file - 1))
                )
            ], {}

    cell_exprs = (
        f"coalesce({_cell_sql(quoted(f.name), f.dataType)}, '<c/>')" for f in df.schema
    )
    row_xml_df = df.selectExpr(
        f"binary(concat('<row>', {', '.join(cell_exprs)}, '</row>')) AS row"
    )
    staging_dir = export.draft(label)
    write_from_tasks(row_xml_df, staging_dir, ".xlsx", build_workbooks)
    if not folders.glob_paths(spark, f"{staging_dir}/*.xlsx"):
        write_file(
            f"{folders.qualify_path(spark, staging_dir)}/header.xlsx",
            [xlsx.build_workbook([header])],
        )
    export.publish(staging_dir)
    return staging_dir


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from the export at ``path``. A corrupt file fails the read."""
    files_df = spark.read.format("binaryFile").load(
        VersionedFolder(spark, path).latest()
    )
    blocks_df = scan_workbooks(files_df.select("path", "content"), only=schema.names)
    readable_check = F.assert_true(
        F.isnull("refusal"), F.concat_ws(" is ", "path", "refusal")
    ).isNull()
    numeric_types = {
        f.name: f.dataType for f in schema if isinstance(f.dataType, NumericType)
    }
    # Read numeric columns as strings and cast them, because very large values were written as text.
    read_types = {
        f.name: "string" if f.name in numeric_types else f.dataType.simpleString()
        for f in schema
    }
    rows_df = select_sheet_columns(
        blocks_df.filter(readable_check), read_types, header_names()
    )
    return rows_df.select([F.col(quoted(f.name)).cast(f.dataType) for f in schema])


def _cell_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that serializes a value to cell XML, or null if it is missing."""
    if isinstance(data_type, BooleanType):
        return f"""concat('<c t="b"><v>', int({value}), '</v></c>')"""
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        seconds = f"bigint(CAST({value} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01')"
        days = f"({seconds} / {xlsx.SECONDS_PER_DAY} + {xlsx.EPOCH_SERIAL_1900})"
        serial = f"{days} - int({days} < {xlsx.PHANTOM_LEAP_DAY + 1})"
        return f"""concat('<c s="1"><v>', {serial}, '</v></c>')"""
    if isinstance(data_type, NumericType):
        return f"""CASE
            WHEN abs(double({value})) < {_MAX_EXACT_INTEGER} THEN concat('<c><v>', {value}, '</v></c>')
            WHEN NOT isnan({value}) THEN concat('{_TEXT_START}', {value}, '{_TEXT_END}')
        END"""
    text = f"string({value})"
    escaped = f"""transform(split(replace({text}, '_x', '_x005F_x'), ''), letter -> CASE
        WHEN letter RLIKE r'{_MARKUP}' THEN format_string('&#%d;', ascii(letter))
        WHEN letter RLIKE r'{_CONTROL}' THEN format_string('_x%04X_', ascii(letter))
        ELSE letter
    END)"""
    return f"""CASE
        WHEN {text} = trim({text}) AND {text} NOT RLIKE r'{_ESCAPE_CANDIDATE_PATTERN}'
            THEN concat('<c t="inlineStr"><is><t>', {text}, '{_TEXT_END}')
        ELSE concat('{_TEXT_START}', array_join({escaped}, ''), '{_TEXT_END}')
    END"""
