"""Strict parsing of uploaded CSV files with per-line validation.

Spark's CSV reader can't report the file and line number of a malformed record, and it accepts
padded numbers, ``NaN`` and ``1d``. This module splits files into numbered lines and validates them
against a strict grammar using Spark's string functions. Double-quoted fields may contain commas
and doubled quotes, but not line breaks. Whitespace is not trimmed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import quoted
from lotledger.operators.partitions import has_few_splits
from lotledger.session import create_local_df

OK = "ok"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
FIELD_KINDS = ["empty", "integer", "decimal", "text"]
# Files above this size take too long to parse in a single task.
OVERSIZED_BYTES = 256 * 2**20

INTEGER_PATTERN = r"[+-]?+\d++"
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
}
_BYTE_ORDER_MARK = r"\x{feff}"


def split_numbered_lines(files: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, line)`` for each non-empty line after the header (line 1).

    Lines normally stay in their file's partition. They are repartitioned before the expensive
    parsing step only if the file is oversized or there are too few splits to use all cores.
    """

    def explode_lines(df: DataFrame) -> DataFrame:
        text = F.replace(F.col("content").cast("string"), F.lit("\r\n"), F.lit("\n"))
        lines = df.select(
            "file_id", F.posexplode(F.split(text, "\n")).alias("index", "line")
        )
        data_lines = lines.filter((F.col("index") > 0) & (F.col("line") != ""))
        return data_lines.select(
            "file_id", (F.col("index") + 1).alias("line_no"), "line"
        )

    if has_few_splits(files):
        return explode_lines(files).repartition("file_id", "line_no")
    is_oversized = F.octet_length("content") > OVERSIZED_BYTES
    if files.filter(is_oversized).isEmpty():
        return explode_lines(files)
    repartitioned_df = explode_lines(files.filter(is_oversized)).repartition(
        "file_id", "line_no"
    )
    return explode_lines(files.filter(~is_oversized)).union(repartitioned_df)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), inner).otherwise(
            field
        )

    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str], accept: Column
) -> DataFrame:
    """Parse lines, adding a ``status`` and typed ``columns`` (int, bigint, double or string).

    The status is ``field_count`` if a line has the wrong number of fields, ``bad_value`` if a
    non-empty field doesn't match its type or the typed values fail ``accept``, and ``ok``
    otherwise. Empty fields become null, as do all values of an invalid line.
    """
    dtypes = list(columns.values())
    line_pattern = ",".join(_field_pattern(dtype) for dtype in dtypes)
    parsed = F.struct(
        split_fields(F.col("line")).alias("fields"),
        F.col("line").rlike(rf"^{line_pattern}\z").alias("well_formed"),
    )
    # inline() blocks predicate pushdown, which would otherwise re-split the line for each column.
    split_df = lines.select("*", F.inline(F.array(parsed)))
    cast_exprs = (
        f"if(well_formed AND fields[{i}] != '', try_cast(fields[{i}] AS {dtype}), NULL)"
        f" AS {quoted(name)}"
        for i, (name, dtype) in enumerate(columns.items())
    )
    is_valid = F.col("well_formed") & accept
    for i, (name, dtype) in enumerate(columns.items()):
        if _TYPE_PATTERNS.get(dtype) == INTEGER_PATTERN:
            is_valid &= F.isnotnull(quoted(name)) | (F.col("fields")[i] == "")
    value_status = F.when(is_valid, OK).otherwise(BAD_VALUE)
    status = F.when(F.size("fields") == len(dtypes), value_status).otherwise(
        FIELD_COUNT
    )
    validated_df = split_df.selectExpr("*", *cast_exprs).withColumn("status", status)
    output_exprs = (
        f"if(status = '{OK}', {name}, NULL) AS {name}" for name in map(quoted, columns)
    )
    return validated_df.selectExpr(*lines.columns, "status", *output_exprs)


def read_first_header(files: DataFrame) -> list[str]:
    """Return the column names from the header of the non-empty file with the lowest ID."""
    text = F.col("content").cast("string")
    line = F.regexp_replace(
        F.substring_index(text, "\n", 1), rf"^{_BYTE_ORDER_MARK}|\r\z", ""
    )
    headers = files.filter(text != "").select("file_id", line.alias("line"))
    min_file_id = files.agg(F.min("file_id")).first()[0]
    # Try the lowest ID first to avoid a full scan, which is needed only if that file is empty.
    for candidates in (headers.filter(F.col("file_id") == min_file_id), headers):
        first = (
            candidates.orderBy("file_id")
            .limit(1)
            .select(split_fields(F.col("line")))
            .first()
        )
        if first:
            return first[0]
    return []


def infer_types(
    files: DataFrame,
    num_columns: int | None = None,
    first_column_name: str | None = None,
) -> DataFrame:
    """Infer each column's type from all lines, and return it with the counts per field kind.

    Lines whose first field is ``first_column_name`` are skipped as repeated headers. Lines without
    exactly ``num_columns`` fields are also skipped. Both default to the first file's header.

    A column is ``string`` if it has any text or only empty fields, else ``double`` if it has any
    decimal, else ``bigint``.
    """
    names = dict(enumerate(read_first_header(files)))
    num_columns = num_columns or len(names)
    fields = F.explode(F.array(split_fields(F.col("line")))).alias("fields")
    is_header = F.get("fields", 0).eqNullSafe(first_column_name or names.get(0))
    is_record = (F.size("fields") == num_columns) & ~is_header
    counts = (
        split_numbered_lines(files)
        .select(fields)
        .filter(is_record)
        .select(F.posexplode("fields").alias("index", "field"))
        .withColumn("kind", _field_kind(F.col("field")))
        .groupBy("index")
        .pivot("kind", FIELD_KINDS)
        .count()
    )
    positions = [(index, names.get(index)) for index in range(num_columns)]
    header_df = create_local_df(
        files.sparkSession, positions, "index int, column_name string"
    )
    inferred_type = (
        F.when(
            (F.col("text") > 0) | (F.col("integer") + F.col("decimal") == 0), "string"
        )
        .when(F.col("decimal") > 0, "double")
        .otherwise("bigint")
    )
    column_stats = header_df.join(counts, "index", "left").fillna(0, FIELD_KINDS)
    return column_stats.select(
        (F.col("index") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        *(F.col(kind).alias(f"{kind}_count") for kind in FIELD_KINDS),
    )


def _field_kind(field: Column) -> Column:
    return (
        F.when(field == "", "empty")
        .when(~field.rlike(rf"^{NUMBER_PATTERN}\z"), "text")
        .when(field.contains(".") | ~field.rlike(rf"^{INTEGER_PATTERN}\z"), "decimal")
        .when(field.try_cast("bigint").isNull(), "decimal")
        .otherwise("integer")
    )


def _field_pattern(kind: str) -> str:
    if kind == "string":
        return rf"(?>{_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"
    return f'(?:{_TYPE_PATTERNS[kind]}|"(?:{_TYPE_PATTERNS[kind]})?+")?+'
