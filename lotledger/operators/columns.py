"""Validate, rename, cast, drop and unpivot DataFrame columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import literal_array, whole_number
from lotledger.functions.text import header_name, quoted
from lotledger.session import create_local_df


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize raw headers into column names. Raise ``ValueError`` if any names collide."""
    names = [header_name(header) for header in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Headers collide as: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their expected types, for example after reading from CSV.

    NaN becomes null. A value that is invalid for its type, such as 2.7 for an integer, fails the job.
    """

    def cast_strictly(name: str, dtype: str) -> Column:
        value = F.col(quoted(name))
        cast_value = value.try_cast(dtype)
        if dtype.endswith("int"):
            cast_value = whole_number(value.try_cast("decimal(38,18)"), dtype)
        cast_error = F.raise_error(
            F.concat(F.lit(f"{name} must be of type {dtype}, not "), value)
        )
        has_value = value.isNotNull() & ~F.isnan(value.try_cast("double"))
        return F.when(has_value, F.coalesce(cast_value, cast_error))

    mismatched = [name for name, dtype in df.dtypes if types.get(name, dtype) != dtype]
    return (
        df.withColumns({name: cast_strictly(name, types[name]) for name in mismatched})
        if mismatched
        else df
    )


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column doesn't exist."""
    require_columns(df, names)
    return df.drop(*names)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` from wide to long format, with one row per value, including nulls.

    Returns the ``keep`` columns, the zero-based ``column_index``, the column name and the value.
    Values that can't be cast to ``value_type`` become null. Exploding one array keeps the plan
    small for hundreds of columns, whereas ``unpivot`` creates a projection for each.
    """
    cast_exprs = ", ".join(
        f"try_cast({quoted(column)} AS {value_type})" for column in columns
    )
    id_cols = [quoted(column) for column in keep]
    long_df = df.selectExpr(
        *id_cols, f"posexplode(array({cast_exprs})) AS (column_index, {quoted(value)})"
    )
    column_name = F.get(literal_array(columns, "string"), "column_index")
    return long_df.select(
        *id_cols, "column_index", column_name.alias(name), quoted(value)
    )


def restore_column_names(
    summary_df: DataFrame, columns: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Replace ``column_index`` with ``column_name`` in a summary of melted columns.

    Melting an empty DataFrame produces no rows. Each column still gets a summary row, with nulls
    except for the values in ``defaults``.
    """
    schema = "column_index int, column_name string"
    names_df = create_local_df(summary_df.sparkSession, enumerate(columns), schema)
    return (
        names_df.join(summary_df, "column_index", "left")
        .drop("column_index")
        .fillna(dict(defaults))
    )
