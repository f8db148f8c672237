"""Read Excel workbooks in parallel.

Tasks parse each file's first sheet into *blocks* of rows. Every block includes the file's header
row, so header matching and cell casting are plain Spark expressions that need no join, even when
layouts differ between files.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.functions.dates import parse_timestamp
from lotledger.operators.partitions import repartition_if_few_splits
from lotledger.session import register_pickle_by_value
from lotledger.sources import xlsx
from lotledger.sources.folders import checkpoint
from lotledger.sources.inputs import EMPTY_UPLOAD_REASON, HIDDEN_UPLOAD_REASON
from lotledger.sources.stored import replace_table

CELL_TYPE = (
    "struct<text: string, number: double, date: timestamp_ntz, boolean: boolean>"
)
BLOCK_SCHEMA = f"""
    refusal string,
    block_no int,
    header array<{CELL_TYPE}>,
    rows array<struct<sheet_row: int, cells: array<{CELL_TYPE}>>>
"""

CELLS_PER_BLOCK = 20_000

register_pickle_by_value(__name__, xlsx.__name__)


def scan_workbooks(files: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """Parse each file's ``content`` into ``BLOCK_SCHEMA`` columns, passing other columns through.

    Every file has a block 0. ``header`` is sheet row 1, and ``rows`` holds the non-empty rows below
    it. A corrupt file yields no rows and reports the rejection reason in ``refusal``.

    Spark can't prune columns inside a workbook. To prune them, pass the required headers as
    ``only``; cells under other headers are then left empty.
    """
    headers = None if only is None else {header.strip().lower() for header in only}
    schema = StructType(
        [*files.drop("content").schema, *StructType.fromDDL(BLOCK_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata_rows = batch.drop_columns("content").to_pylist()
            for metadata, content in zip(metadata_rows, batch["content"]):
                yield from _file_batches(
                    metadata, content.as_py(), headers, arrow_schema
                )

    return repartition_if_few_splits(files).mapInArrow(parse_partition, schema)


def reject_files(blocks: DataFrame, reason: Column) -> DataFrame:
    """Mark files as rejected where ``reason``, an expression over ``header``, is not null.

    An existing rejection reason takes precedence.
    """
    return blocks.withColumn("refusal", F.coalesce("refusal", reason))


def select_file_entries(blocks: DataFrame) -> DataFrame:
    """Return one row per file, with its ``refusal`` and ``header``."""
    return blocks.where(F.col("block_no") == 0).drop("block_no", "rows")


def quarantine_rejected_files(blocks: DataFrame, path: str) -> DataFrame:
    """Record rejected files in the table at ``path``, and return the blocks of accepted files.

    The blocks are checkpointed so that each file is parsed only once.
    """
    checkpointed_df = checkpoint(blocks)
    rejected_df = (
        select_file_entries(checkpointed_df).dropna(subset="refusal").drop("header")
    )
    replace_table(rejected_df, path)
    return checkpointed_df.where(F.isnull("refusal"))


def explode_sheet_rows(blocks: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode blocks into sheet rows: ``keep`` (evaluated per block), then ``sheet_row, cells``."""
    projected_df = blocks.select(*keep, "rows")
    return projected_df.select(*projected_df.columns[:-1], F.inline("rows"))


def explode_sheet_cells(blocks: DataFrame, *keep: str) -> DataFrame:
    """Return one row per non-empty data cell, with its position, header, type and value."""
    cells = explode_sheet_rows(blocks, *keep, "header").select(
        "*", F.posexplode("cells")
    )
    cell = F.col("col")
    cell_type = F.coalesce(
        *(
            F.when(cell[field].isNotNull(), field)
            for field in ("text", "number", "date", "boolean")
        )
    )
    return cells.where(cell.isNotNull()).select(
        *keep,
        "sheet_row",
        (F.col("pos") + 1).alias("column_no"),
        F.get("header", "pos")["text"].alias("header"),
        cell_type.alias("cell_type"),
        F.coalesce(cell["text"], cell["boolean"].cast("string")).alias("text_value"),
        cell["number"].alias("number_value"),
        cell["date"].alias("date_value"),
    )


def header_names(normalize: Callable[[Column], Column] = lambda text: text) -> Column:
    """Return a block's text headers in column order, with ``normalize`` applied to each."""
    return F.transform("header", lambda cell: normalize(cell["text"]))


def select_sheet_columns(
    blocks: DataFrame,
    columns: Mapping[str, str],
    headers: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``keep``, ``sheet_row`` and ``columns``, cast to the given types, for each sheet row.

    Each name resolves to its leftmost match in ``headers``. Columns missing from a file are null.
    """
    positions = F.array(*(F.array_position("headers", name) for name in columns)).cast(
        "array<int>"
    )
    rows = explode_sheet_rows(
        blocks.withColumn("headers", headers), *keep, positions.alias("places")
    )
    cell_exprs = (
        f"get(cells, places[{i}] - 1) AS cell_{i}" for i in range(len(columns))
    )
    typed_cols = (
        _cast_cell(f"cell_{i}", data_type).alias(name)
        for i, (name, data_type) in enumerate(columns.items())
    )
    passthrough_cols = [name for name in (*keep, "sheet_row") if name not in columns]
    return rows.selectExpr(*passthrough_cols, *cell_exprs).select(
        *passthrough_cols, *typed_cols
    )


def _cast_cell(cell: str, data_type: str) -> Column:
    """Cast the struct column named ``cell`` to a Spark type, returning null on a type mismatch.

    Any value can be cast to a string, and dates are also parsed from text.
    """
    integer_expr = f"if({cell}.number % 1 = 0, {cell}.number, NULL)"
    if data_type == "string":
        fallbacks = [f"try_cast({integer_expr} AS bigint)"]
        fallbacks += [f"{cell}.{field}" for field in ("number", "date", "boolean")]
        return F.expr(
            f"coalesce({cell}.text, {', '.join(f'string({value})' for value in fallbacks)})"
        )
    if data_type == "boolean":
        return F.col(f"{cell}.boolean")
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return F.coalesce(f"{cell}.date", parse_timestamp(f"{cell}.text")).cast(
            data_type
        )
    number_expr = integer_expr if data_type.endswith("int") else f"{cell}.number"
    return F.expr(f"try_cast({number_expr} AS {data_type})")


def _file_batches(
    metadata: dict, content: bytes | None, headers: set[str] | None, schema: pa.Schema
) -> Iterable[pa.RecordBatch]:
    """Return a file's blocks as record batches, or a single batch with its rejection reason.

    Corruption may only be detected at the end of the file, so blocks are buffered until parsing
    completes. The buffer is compressed and uses about as much memory as the file itself.
    """

    def to_batch(block: tuple) -> pa.RecordBatch:
        record = pa.array([(*metadata.values(), *block)], pa.struct(schema))
        return pa.RecordBatch.from_struct_array(record)

    if not content:
        return [
            to_batch(
                (
                    HIDDEN_UPLOAD_REASON if content is None else EMPTY_UPLOAD_REASON,
                    0,
                    [],
                    [],
                )
            )
        ]
    buffer = pa.BufferOutputStream()
    blocks = _split_into_blocks(content, headers)
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(buffer, schema, options=options) as stream:
        while True:
            try:
                block = next(blocks)
            except StopIteration:
                break
            except xlsx.CORRUPT_FILE_ERRORS as error:
                return [to_batch((f"unreadable: {error}", 0, [], []))]
            stream.write_batch(to_batch(block))
    return pa.ipc.open_stream(
        buffer.getvalue(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )


def _split_into_blocks(content: bytes, headers: set[str] | None) -> Iterator[tuple]:
    block_no, header, rows, block_size = 0, [], [], 0
    for row_no, cells in xlsx.read_rows(content, headers):
        if row_no == 1:
            header = cells
            continue
        if block_size >= CELLS_PER_BLOCK:
            yield None, block_no, header, rows
            block_no, rows, block_size = block_no + 1, [], 0
        rows.append((row_no, cells))
        block_size += len(cells) + 1
    yield None, block_no, header, rows
