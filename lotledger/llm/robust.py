"""Per-group robust Mahalanobis distances in pure Spark SQL.

Each group's location and scatter are its minimum covariance determinant (MCD) estimates: the mean
and covariance of its most tightly clustered subset of points. Fitting follows FAST-MCD (Rousseeuw
and Van Driessen, 1999): try many initial estimates on a small sample of each group, run
concentration steps from the best one on all points until convergence, then reweight the result.

A concentration step is one aggregation over all groups. Tasks sum moments within narrow distance
bins, and the nearest bins form the next estimate. No group is ever collected, and the estimates
stay in a DataFrame regardless of the number of groups.

The identity matrix is added to every covariance as a ridge term. This keeps it invertible when a
feature is nearly constant, and requires each feature to be in units of its smallest meaningful
difference.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.joins import join_materialized
from lotledger.operators.ranking import keep_first
from lotledger.sources.folders import materialize

# An estimate has converged once a step lowers its log-determinant by less than this.
MIN_GAIN = 0.005
REWEIGHT_LEVEL = 0.975
# Initial estimates are compared after TRIAL_STEPS steps on POOL_SIZE sampled points per group.
RANDOM_STARTS = 30
TRIAL_STEPS = 2
POOL_SIZE = 100

# Features are rounded to multiples of 1 / _GRID so that their sums are exact in any order.
_GRID = 64
_BINS_PER_LOG = 32


def with_robust_distances(
    df: DataFrame, group_key: Column, features: Sequence[Column], support: float = 0.6
) -> DataFrame:
    """Add ``distance``, each row's squared Mahalanobis distance from its group's robust centre.

    ``support`` is the fraction of each group used for the MCD estimate. Rows with a null feature
    are excluded from the fit and get a null distance. Groups of one or two use all their rows.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and less than 1")
    space = _Space(len(features))
    feature_cols = {
        f"x{i}": F.rint(feature * _GRID) / _GRID for i, feature in enumerate(features)
    }
    features_df = df.withColumns({"group": group_key, **feature_cols})
    points_df = features_df.select("group", *feature_cols).dropna()

    raw_fit_df = _fit_min_covariance_determinant(points_df, space, support)
    raw_fit_df = materialize(
        space.factor(raw_fit_df, _consistency_factor(space.size, support))
    )
    distances_df = space.measure(join_materialized(points_df, raw_fit_df, ["group"]))
    is_inlier = f"distance <= {chi_square_quantile(REWEIGHT_LEVEL, space.size)!r}D"
    reweighted_df = space.estimate(
        distances_df.groupBy("group").agg(*space.sums(f"double({is_inlier})"))
    )
    final_fit_df = materialize(
        space.factor(reweighted_df, _consistency_factor(space.size, REWEIGHT_LEVEL))
    )
    return space.measure(
        join_materialized(features_df, final_fit_df, ["group"], "left")
    ).select(*df.columns, "distance")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF from the regularized lower incomplete gamma power series."""
    shape, x = dof / 2, value / 2
    if x <= 0:
        return 0.0
    powers = (shape + k for k in range(200 + 2 * int(x)))
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 3 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _consistency_factor(size: int, fraction: float) -> float:
    """Return the covariance correction for a normal truncated to its central ``fraction``."""
    return fraction / chi_square_cdf(chi_square_quantile(fraction, size), size + 2)


def _fit_min_covariance_determinant(
    points_df: DataFrame, space: "_Space", support: float
) -> DataFrame:
    """Run concentration steps from each group's best initial estimate until convergence."""
    active_df = _select_initial_estimates(points_df, space, support)
    history_df = None
    # The ridge term bounds the determinant from below, so this loop always terminates.
    while history_df is None or not active_df.isEmpty():
        updated_df = materialize(
            _run_concentration_step(
                join_materialized(points_df, active_df, ["group"]), space, support
            )
        )
        history_df = (
            updated_df if history_df is None else history_df.unionByName(updated_df)
        )
        active_df = updated_df.filter(F.col("log_det") < F.col("previous") - MIN_GAIN)
        active_df = active_df.withColumn("previous", F.col("log_det"))
    return keep_first(history_df, ["group"], ["log_det"]).select(
        "group", *space.parameters
    )


def _select_initial_estimates(
    points_df: DataFrame, space: "_Space", support: float
) -> DataFrame:
    """Select each group's best initial estimate from trials on a sample of its points.

    Start 0 uses the whole sample. The others use subsets small enough that some have no outliers.
    """
    sample_df = materialize(
        _with_random_rank(points_df, "group").filter(f"place <= {POOL_SIZE}")
    )
    trials_df = sample_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(RANDOM_STARTS)))
    )
    trials_df = _with_random_rank(trials_df, "group", "start")
    subsets = trials_df.filter(f"start = 0 OR place <= {space.size + 1}").groupBy(
        "group", "start"
    )
    estimates_df = space.factor(space.estimate(subsets.agg(*space.sums())))
    estimates_df = estimates_df.withColumn("previous", F.lit(math.inf))
    for _ in range(TRIAL_STEPS):
        estimates_df = _run_concentration_step(
            sample_df.join(materialize(estimates_df), "group"), space, support
        )
    return materialize(keep_first(estimates_df, ["group"], ["log_det", "start"]))


def _with_random_rank(points_df: DataFrame, *keys: str) -> DataFrame:
    hash_order_window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(*points_df.columns)
    )
    return points_df.withColumn("place", F.row_number().over(hash_order_window))


def _run_concentration_step(
    joined_df: DataFrame, space: "_Space", support: float
) -> DataFrame:
    """Refit each estimate on its nearest points, giving the last distance bin a partial weight."""
    keys = ["group", "start", "previous"]
    distance_bin = F.floor(F.log1p("distance") * _BINS_PER_LOG).alias("shell")
    bins_df = space.measure(joined_df).groupBy(*keys, distance_bin).agg(*space.sums())
    estimate_window = Window.partitionBy("group", "start")
    n_closer = F.sum("n").over(estimate_window.orderBy("shell")) - F.col("n")
    n_remaining = F.ceil(F.sum("n").over(estimate_window) * support) - n_closer
    bins_df = bins_df.withColumn(
        "share", F.least(n_remaining / F.col("n"), F.lit(1.0))
    ).filter("share > 0")
    weighted_sums = (F.expr(f"sum(share * {name}) AS {name}") for name in space.moments)
    return space.factor(space.estimate(bins_df.groupBy(*keys).agg(*weighted_sums)))


class _Space:
    """Fixed-dimension linear algebra implemented as column expressions.

    Column prefixes: ``x`` for a point, ``m`` for a mean, ``c`` for a covariance and ``l`` for its
    lower Cholesky factor.
    """

    def __init__(self, size: int):
        self.size = size
        self.cells = [(i, j) for i in range(size) for j in range(i + 1)]
        self.parameters = [f"m{i}" for i in range(size)] + [
            f"c{i}_{j}" for i, j in self.cells
        ]
        self.moments = {
            "n": "1D",
            **{f"s{i}": f"x{i}" for i in range(size)},
            **{f"s{i}_{j}": f"x{i} * x{j}" for i, j in self.cells},
        }

    def sums(self, weight: str = "1D") -> list[Column]:
        return [
            F.expr(f"sum({weight} * {term}) AS {name}")
            for name, term in self.moments.items()
        ]

    def estimate(self, moments_df: DataFrame) -> DataFrame:
        means = (f"s{i} / n AS m{i}" for i in range(self.size))
        covariances = (
            f"s{i}_{j} / n - s{i} / n * (s{j} / n) AS c{i}_{j}" for i, j in self.cells
        )
        return moments_df.selectExpr("*", *means, *covariances).drop(*self.moments)

    def factor(self, estimates_df: DataFrame, scale: float = 1.0) -> DataFrame:
        """Add the Cholesky factor and ``log_det`` of ``scale * covariance + identity``."""
        entries = []
        for i, j in self.cells:
            cross_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            residual = f"c{i}_{j} * {scale!r}D{cross_terms}"
            entry = (
                f"sqrt(greatest(1 + {residual}, 1))"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            entries.append(f"{entry} AS l{i}_{j}")
        diagonal_product = " * ".join(f"l{i}_{i}" for i in range(self.size))
        return estimates_df.selectExpr(
            "*", *entries, f"2 * ln({diagonal_product}) AS log_det"
        )

    def measure(self, joined_df: DataFrame) -> DataFrame:
        """Add the squared ``distance`` to rows containing a point, mean and Cholesky factor."""
        substitution_exprs = []
        for i in range(self.size):
            cross_terms = "".join(f" - l{i}_{k} * y{k}" for k in range(i))
            substitution_exprs.append(f"(x{i} - m{i}{cross_terms}) / l{i}_{i} AS y{i}")
        sum_of_squares = " + ".join(f"y{i} * y{i}" for i in range(self.size))
        return joined_df.selectExpr(
            "*", *substitution_exprs, f"{sum_of_squares} AS distance"
        )
