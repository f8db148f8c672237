"""Numeric helpers for spreadsheet data, where doubles represent counts, codes or missing values."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. NaN means missing here, but Spark treats it as the largest value."""
    return F.nanvl(number, F.lit(None))


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def whole_number(number: Column, data_type: DataType | str = "bigint") -> Column:
    """Cast losslessly to an integer, or return null. A plain cast would truncate 2.7 to 2."""
    integer = number.try_cast(data_type)
    return F.when(integer == number, integer)


def plain_digits(code: Column) -> Column:
    """Format a numeric code as a string without scientific notation or a trailing ``.0``."""
    return code.try_cast("decimal(38,0)").cast("string")


def respell_code(text: Column) -> Column:
    """Normalize a code formatted as a double, like ``4005.0`` or ``9.9E14``, to plain digits.

    ``NaN`` and infinities become null. Other strings are unchanged, including leading zeros.
    """
    double_pattern = r"(?:0|[1-9]\d*)\.0+|[1-9](?:\.\d+)?e\+?\d+|nan|inf|infinity"
    return F.when(
        text.rlike(rf"(?i)^-?(?:{double_pattern})\z"), plain_digits(text)
    ).otherwise(text)


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its size."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
