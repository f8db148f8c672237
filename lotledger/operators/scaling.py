"""Feature standardization using training set statistics.

MLlib's scaler divides by the sample standard deviation and can't skip missing values. This one
divides by the population standard deviation of each feature's finite values.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import finite_or_null
from lotledger.functions.text import quoted
from lotledger.operators.columns import melt


class ScalingParams(NamedTuple):
    """A feature's mean and stddev (1 if constant). Both are None if it has no finite values."""

    feature: str
    mean: float | None
    divisor: float | None

    def sql(self) -> str:
        """Return SQL for the standardized feature; null if non-finite or no scale was fitted."""
        if self.mean is None:
            return "double(NULL)"
        column_sql = quoted(self.feature)
        scaled_sql = (
            f"({column_sql} - double('{self.mean!r}')) / double('{self.divisor!r}')"
        )
        return f"CASE WHEN abs({column_sql}) < double('infinity') THEN {scaled_sql} END"


def fit_scales(training: DataFrame, features: Sequence[str]) -> list[ScalingParams]:
    """Compute scaling parameters for all features in one pass."""
    value = finite_or_null(F.col("value"))
    # Compare min and max, because a constant's mean and stddev can have floating-point error.
    is_constant = F.min(value) == F.max(value)
    by_feature = melt(training, features).groupBy("column_index")
    stats_df = by_feature.agg(
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)),
        F.when(is_constant, 1.0).otherwise(F.stddev_pop(value)),
    )
    stats_by_index = {
        index: (mean, divisor) for index, mean, divisor in stats_df.collect()
    }
    return [
        ScalingParams(name, *stats_by_index.get(index, (None, None)))
        for index, name in enumerate(features)
    ]


def standardize(df: DataFrame, scales: Sequence[ScalingParams]) -> DataFrame:
    """Replace each feature with its standardized value. Other columns are unchanged."""
    return df.withColumns({scale.feature: F.expr(scale.sql()) for scale in scales})


def build_scaling_stage(
    scales: Sequence[ScalingParams], output_cols: Sequence[str]
) -> SQLTransformer:
    """Build a stage, saved with the model, that adds standardized features as ``output_cols``."""
    scaled_sql = ", ".join(
        f"{scale.sql()} AS {quoted(name)}" for scale, name in zip(scales, output_cols)
    )
    return SQLTransformer(statement=f"SELECT *, {scaled_sql} FROM __THIS__")
