import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, VarcharType

from lotledger.functions import dates, narrowing, numbers, text


def apply(spark, column_fn, values, dtype):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def apply_narrowing_cast(spark, values, source_type, target_type):
    def build_result_struct(value):
        narrowing_fns = (narrowing.convert, narrowing.misfit, narrowing.force)
        return F.struct(*(fn(value, target_type) for fn in narrowing_fns))

    return apply(spark, build_result_struct, values, source_type)


def test_parse_timestamp_accepts_only_supported_formats(spark):
    valid = ["2012-01-02", " 1/2/2012 ", "01/02/2012", "2012-01-02 00:00:00"]
    invalid = ["2012-1-2", "2012-01-02 1:00", "2013-02-29", "0000-01-01", "2012-01-02Z"]
    invalid += ["now", "", None]
    parsed = apply(spark, dates.parse_timestamp, valid + invalid, "string")
    assert parsed == [datetime(2012, 1, 2)] * len(valid) + [None] * len(invalid)


def test_parse_period_accepts_full_month_names_or_iso_dates(spark):
    valid = ["May 2012", " MAY 2012 ", "2012-05-01"]
    invalid = ["Sep 2012", "May  2012", "5/1/2012", None]
    parsed = apply(spark, dates.parse_period, valid + invalid, "string")
    assert parsed == [datetime(2012, 5, 1)] * len(valid) + [None] * len(invalid)


def test_epoch_seconds_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2022, 3, 13, 2, 30),
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    seconds = apply(spark, dates.epoch_seconds, timestamps, "timestamp_ntz")
    assert seconds == [(ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps]
    assert (
        apply(spark, dates.from_epoch_seconds, [s + 0.75 for s in seconds], "double")
        == timestamps
    )


def test_converts_doubles_to_integers_and_digit_strings(spark):
    values = [3.0, 2.7, math.nan, math.inf, 530330001001000.0, None]
    integers = apply(spark, numbers.whole_number, values, "double")
    assert integers == [3, None, None, None, 530330001001000, None]
    codes = apply(
        spark, numbers.plain_digits, [530330001001000.0, 1e22, math.nan], "double"
    )
    assert codes == ["530330001001000", "1" + "0" * 22, None]


def test_normalizes_codes_formatted_as_doubles(spark):
    cases = {"4005.0": "4005", "9.9E3": "9900", "0.0": "0", "-1.0": "-1", "NaN": None}
    cases |= {
        "Inf": None,
        "0012": "0012",
        "0012.00": "0012.00",
        "12.5": "12.5",
        "n/a": "n/a",
    }
    assert apply(spark, numbers.respell_code, cases, "string") == list(cases.values())


def test_header_normalization_matches_in_python_and_spark(spark):
    headers = [" Condo Parcel or Plat (Y/N) ", "\tÉtat  Final\n", "x"]
    expected = ["condo_parcel_or_plat_ y_n ", "état__final", "x"]
    assert list(map(text.header_name, headers)) == expected
    assert apply(spark, text.normalize_header, headers, "string") == expected


def test_varchar_length_and_truncation_use_code_points(spark):
    assert apply_narrowing_cast(
        spark, ["Yes", "\U0001f3e0", "", None], "string", VarcharType(1)
    ) == [
        ("Yes", True, "Y"),
        ("\U0001f3e0", False, "\U0001f3e0"),
        ("", False, ""),
        (None, False, None),
    ]


def test_only_forced_integer_cast_rounds_and_clamps(spark):
    assert apply_narrowing_cast(
        spark, [2.0, 2.5, -1e10, math.nan], "double", IntegerType()
    ) == [
        (2, False, 2),
        (None, True, 3),
        (None, True, -(2**31)),
        (None, False, None),
    ]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.floats(-1001, 1001) | st.integers(-(10**6), 10**6).map(lambda n: n / 1000)
    )
)
@example([999.995, math.nextafter(999.995, 0), -999.995, 1.005, 2.675])
def test_decimal_cast_rounds_from_shortest_float_repr(spark, values):
    max_value, expected = Decimal("999.99"), []
    for value in values:
        rounded = Decimal(repr(value)).quantize(max_value, ROUND_HALF_UP)
        fits = abs(rounded) <= max_value
        expected.append(
            (
                rounded if fits else None,
                not fits,
                min(max(rounded, -max_value), max_value),
            )
        )
    assert apply_narrowing_cast(spark, values, "double", DecimalType(5, 2)) == expected


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_year_range_bounds_are_inclusive(spark, kind):
    def is_in_range(value):
        return dates.is_in_year_range(value.cast(kind), 2023, 2025)

    timestamps = [
        "2022-12-31 23:59:59",
        "2023-01-01",
        "2025-12-31 23:59:59",
        "2026-01-01",
        None,
    ]
    assert apply(spark, is_in_range, timestamps, "string") == [
        False,
        True,
        True,
        False,
        None,
    ]
