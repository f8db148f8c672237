"""String helpers for header normalization, identifier quoting and case-insensitive comparison."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In a header, spaces and slashes become underscores, and parentheses become spaces.
HEADER_PUNCTUATION = " /()"
HEADER_REPLACEMENTS = "__  "


def header_name(header: str) -> str:
    """Normalize a raw header to a column name, e.g. ``' Issued Date'`` to ``'issued_date'``."""
    return (
        header.strip()
        .lower()
        .translate(str.maketrans(HEADER_PUNCTUATION, HEADER_REPLACEMENTS))
    )


def normalize_header(header: Column) -> Column:
    """Normalize a column of headers like :func:`header_name`, e.g. for multi-file reads."""
    stripped = F.regexp_replace(header, r"(?U)^\s+|\s+\z", "")
    return F.translate(F.lower(stripped), HEADER_PUNCTUATION, HEADER_REPLACEMENTS)


def apply_renames(name: Column, renames: Mapping[str, str]) -> Column:
    """Look up a name in ``renames``, falling back to the original name."""
    rename_map = F.from_json(F.lit(json.dumps(dict(renames))), "map<string, string>")
    return F.coalesce(F.try_element_at(rename_map, name), name)


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and other special characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def name_key(text: Column | str) -> Column:
    """Trim and lowercase a name for use as a join key across sources. Blank names become null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def case_insensitive_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the columns with strings lowercased, matching how the warehouse compares values."""
    dtypes = dict(df.dtypes)
    return [
        F.lower(quoted(c)) if dtypes[c] == "string" else F.col(quoted(c))
        for c in columns
    ]
