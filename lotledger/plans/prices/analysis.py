"""Home price trends and their correlation with permitted housing supply.

Regions are matched to neighborhoods on trimmed, case-insensitive names; blank names are ignored.
Both sides are aggregated before the join, so duplicate price rows never inflate permit counts.
"""

from collections import defaultdict
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.numbers import finite_or_null
from lotledger.functions.text import name_key, quoted
from lotledger.operators.correlation import moments, pearson_r
from lotledger.operators.joins import join_lookup
from lotledger.plans import job
from lotledger.plans.permits.cleaning import build_staged_permits
from lotledger.plans.prices.series import (
    REGION_COLUMN,
    parse_header_dates,
    unpivot_prices,
    read_prices,
)
from lotledger.sources.folders import materialize


def read_regional_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide price table, normalizing region names and dropping rows without one."""
    return (
        read_prices(spark, data_dir)
        .withColumn(REGION_COLUMN, name_key(REGION_COLUMN))
        .dropna(subset=REGION_COLUMN)
    )


def unpivot_monthly_prices(wide_df: DataFrame) -> DataFrame:
    """Unpivot the month columns to one row per cell. A non-finite ``price`` becomes null."""
    cells = unpivot_prices(wide_df).dropna(subset="price_date")
    month = F.col("price_date").cast("date").alias("price_month")
    return cells.select(
        REGION_COLUMN,
        month,
        "price_year",
        finite_or_null(F.col("price")).alias("price"),
    )


def reshape_prices_by_year(wide_df: DataFrame) -> DataFrame:
    """Return one row per input row and year: ``region``, ``price_year``, then a column per month.

    Aggregating this layout processes a twelfth as many rows as the long format.
    """
    price_exprs_by_year = defaultdict(list)
    for header in parse_header_dates(wide_df).dropna().collect():
        price_exprs_by_year[header.price_date.year].append(
            f"try_cast({quoted(header.header)} AS double)"
        )
    max_months = max(map(len, price_exprs_by_year.values()))

    def build_year_struct(year: int, price_exprs: list[str]) -> str:
        padded = [*price_exprs, *["double(NULL)"] * (max_months - len(price_exprs))]
        month_fields = ", ".join(
            f"{expr} AS month_{index}" for index, expr in enumerate(padded)
        )
        return f"struct({year} AS price_year, {month_fields})"

    return wide_df.selectExpr(
        REGION_COLUMN,
        f"inline(array({', '.join(starmap(build_year_struct, price_exprs_by_year.items()))}))",
    )


def aggregate_monthly_supply(staged: DataFrame) -> DataFrame:
    """Count permits and sum net new units by neighborhood (as ``region``) and issue month."""
    month = F.trunc(F.col("permit_issued_date").cast("date"), "month").alias(
        "price_month"
    )
    with_region = staged.withColumn(REGION_COLUMN, name_key("neighborhood")).dropna(
        subset=REGION_COLUMN
    )
    return with_region.groupBy(REGION_COLUMN, month).agg(
        F.count("*").alias("permit_count"),
        F.sum("net_units_permitted").alias("net_units"),
    )


@job
def yearly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median monthly price per region and year, and its year-over-year ratio.

    The median is exact: it is computed over at most twelve values, after averaging duplicate rows.
    """
    by_year = reshape_prices_by_year(read_regional_prices(spark, data_dir))
    means = [F.avg(finite_or_null(F.col(month))) for month in by_year.columns[2:]]
    aggregated = by_year.groupBy(REGION_COLUMN, "price_year").agg(
        sum(mean.isNotNull().cast("int") for mean in means).alias("months_priced"),
        F.sort_array(F.array(means), asc=False).alias("nulls_last"),
    )
    count = F.col("months_priced")
    upper, lower = (
        F.get("nulls_last", (n / 2).cast("int")) for n in (count - 1, count)
    )
    median = (upper + lower) / 2
    with_prices = aggregated.filter(count > 0)
    yearly_medians = with_prices.select(
        REGION_COLUMN, "price_year", "months_priced", median.alias("median_price")
    )
    prior_year_window = (
        Window.partitionBy(REGION_COLUMN).orderBy("price_year").rangeBetween(-1, -1)
    )
    ratio = F.try_divide("median_price", F.max("median_price").over(prior_year_window))
    return yearly_medians.withColumn("ratio_to_prior", ratio)


@job
def permits_vs_prices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly prices to permit totals for every region with at least one permit."""
    supply, prices = _load_supply_and_prices(spark, data_dir)
    join_keys = [REGION_COLUMN, "price_month"]
    monthly_prices = prices.groupBy(join_keys).agg(F.avg("price").alias("price"))
    return monthly_prices.join(supply, join_keys, "left").fillna(
        0, ["permit_count", "net_units"]
    )


@job
def supply_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate yearly net new units with yearly mean price for each region with permits.

    Years without a price are excluded; a year with a price but no permits has a supply of 0.
    """
    supply, prices = _load_supply_and_prices(spark, data_dir)
    join_keys = [REGION_COLUMN, "price_year"]
    yearly_supply = (
        supply.withColumn("price_year", F.year("price_month"))
        .groupBy(join_keys)
        .agg(F.sum("net_units").alias("net_units"))
    )
    # Round so that floating-point error in the average doesn't give a constant price any variance.
    yearly_prices = prices.groupBy(join_keys).agg(
        F.round(F.avg("price"), 6).alias("price")
    )
    joined = yearly_prices.join(yearly_supply, join_keys, "left")
    net_units = F.when(F.isnotnull("price"), F.zeroifnull("net_units"))
    region_stats = joined.groupBy(REGION_COLUMN).agg(
        F.zeroifnull(F.sum(net_units)).alias("total"), *moments(net_units, "price")
    )
    return region_stats.select(
        REGION_COLUMN,
        F.col("pair_count").cast("int").alias("year_count"),
        F.col("total").alias("net_units"),
        pearson_r(),
    )


def _load_supply_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load monthly supply and prices, filtering to regions with permits before unpivoting."""
    supply = materialize(
        aggregate_monthly_supply(build_staged_permits(spark, data_dir))
    )
    supply_regions = supply.select(REGION_COLUMN).distinct()
    wide_df = join_lookup(
        read_regional_prices(spark, data_dir),
        supply_regions,
        [REGION_COLUMN],
        "left_semi",
    )
    return supply, unpivot_monthly_prices(wide_df)
