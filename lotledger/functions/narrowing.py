"""Narrowing casts to VARCHAR(n), DECIMAL(p, s) and INT.

String length is measured in Unicode code points. Decimals are rounded half away from zero, based on
a double's shortest decimal representation. Null and NaN are valid for every type and become null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, VarcharType

from lotledger.functions.numbers import nan_to_null, whole_number


def convert(value: Column, target: DataType) -> Column:
    """Cast to the target type. Numbers that don't fit become null; strings are not truncated."""
    if isinstance(target, VarcharType):
        return value
    if isinstance(target, IntegerType):
        return whole_number(value, target)
    return value.try_cast(target)


def misfit(value: Column, target: DataType) -> Column:
    """Check whether narrowing would lose data beyond decimal rounding. Never returns null."""
    if isinstance(target, VarcharType):
        return value.isNotNull() & (F.length(value) > target.length)
    if isinstance(target, DecimalType):
        # Smallest magnitude that overflows after rounding. Comparing is far cheaper than casting.
        overflow_threshold = float(f"{'9' * target.precision}5E-{target.scale + 1}")
        return F.coalesce(F.abs(nan_to_null(value)) >= overflow_threshold, F.lit(False))
    cleaned = nan_to_null(value) if isinstance(target, IntegerType) else value
    return cleaned.isNotNull() & convert(value, target).isNull()


def force(value: Column, target: DataType) -> Column:
    """Coerce to the target type by truncating strings and rounding and clamping numbers."""
    if isinstance(target, VarcharType):
        return F.substring(value, 1, target.length)
    if isinstance(target, DecimalType):
        max_value = Decimal(f"{'9' * target.precision}E-{target.scale}")
        min_value = max_value.copy_negate()
        rounded = value.try_cast(target)
    elif isinstance(target, IntegerType):
        min_value = -(2**31)
        max_value = 2**31 - 1
        rounded = F.round(value).try_cast(target)
    else:
        return value.try_cast(target)
    number = nan_to_null(value)
    bound = F.when(number > 0, F.lit(max_value)).when(number < 0, F.lit(min_value))
    return F.coalesce(rounded, bound.cast(target))
