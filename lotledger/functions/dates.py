"""Date parsing and helpers. All timestamps are TIMESTAMP_NTZ and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.numbers import literal_array

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` after trimming spaces.

    Other formats and invalid dates return null. The format is detected per row, so the result does
    not depend on which format appears first.
    """
    trimmed = F.trim(text)
    us_date_pattern = rf"^(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"
    iso = F.when(
        trimmed.rlike(rf"^{_ISO_DATE_PATTERN}(?: \d\d:\d\d:\d\d)?\z"), trimmed
    ).when(
        trimmed.rlike(us_date_pattern),
        F.regexp_replace(trimmed, us_date_pattern, "$3-$1-$2"),
    )
    return iso.try_cast("timestamp_ntz")


def parse_period(text: Column | str) -> Column:
    """Parse a header like ``2012-01-01`` or ``January 2012`` (as month start), or return null."""
    normalized = F.lower(F.trim(text))
    month_name = F.substring_index(normalized, " ", 1)
    month = F.array_position(literal_array(MONTH_NAMES, "string"), month_name)
    iso = F.when(normalized.rlike(rf"^{_ISO_DATE_PATTERN}\z"), normalized).when(
        normalized.rlike(rf"^(?:{'|'.join(MONTH_NAMES)}) {_YEAR_PATTERN}\z"),
        F.concat_ws("-", F.substring_index(normalized, " ", -1), month, F.lit(1)),
    )
    return iso.try_cast("timestamp_ntz")


def is_in_year_range(
    moment: Column, start_year: int, end_year: int | None = None
) -> Column:
    """Check whether a date or timestamp falls within ``start_year`` to ``end_year``, inclusive.

    Uses a range on the raw column, which allows Parquet predicate pushdown; ``year(...)`` does not.
    """
    lower_bound = moment >= f"{start_year:04d}-01-01"
    return (
        lower_bound
        if end_year is None
        else lower_bound & (moment < f"{end_year + 1:04d}-01-01")
    )


def year_month(moment: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(moment.cast("date").cast("string"), 1, 7)


def quarter_start(moment: Column) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(moment.cast("date"), "quarter")


def epoch_seconds(moment: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01, for timestamp arithmetic."""
    return (moment.cast("timestamp_ntz") - F.expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert :func:`epoch_seconds` back to a timestamp, rounding fractional seconds down."""
    return F.expr(_EPOCH) + F.floor(seconds).cast("bigint").cast("interval second")
