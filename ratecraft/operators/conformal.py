"""Split conformal prediction: distribution-free prediction intervals for claims."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from ratecraft.functions.columns import explode_alternatives
from ratecraft.functions.deviance import TWEEDIE, unit_deviance
from ratecraft.functions.draws import DEFAULT_SEED
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import (
    quantiles,
    running_totals,
    fraction_divmod,
    sums_by_quantile_bin,
    value_at,
)

MIN_DECILE_COVERAGE = 0.85
MAX_COVERAGE_SPREAD = 0.10


@dataclass(frozen=True)
class ErrorScore:
    """A nonconformity score comparing the ``actual`` column with the ``point`` prediction column.

    'raw' is the absolute error. 'pearson' and 'deviance' assume a variance proportional to the
    mean raised to ``power``, so that expensive risks get wider intervals than cheap ones.
    """

    kind: str = "pearson"
    power: float = TWEEDIE
    actual: str = "actual"
    point: str = "point"

    def column(self) -> Column:
        """Return the score as a column expression."""
        y, mu = col(self.actual), col(self.point)
        if self.kind != "deviance":
            return F.abs(y - mu) / self._unit()
        if self.power == TWEEDIE:
            return 2 * F.abs(sqrt(y) - sqrt(mu)) / mu**0.25
        return sqrt(F.abs(unit_deviance(y, mu, self.power)))

    def bounds(self, q: float) -> tuple[Column, Column]:
        """Return the minimum and maximum non-negative outcomes whose score is at most ``q``."""
        mu, zero = col(self.point), lit(0.0)
        if self.kind != "deviance":
            return greatest(mu - q * self._unit(), zero), mu + q * self._unit()
        if self.power == TWEEDIE or math.isinf(q):
            margin = q * mu**0.25 / 2
            return greatest(sqrt(mu) - margin, zero) ** 2, (sqrt(mu) + margin) ** 2
        return self._furthest(q, -1), self._furthest(q, 1)

    def _unit(self) -> Column:
        return {"raw": lit(1.0), "pearson": col(self.point) ** (self.power / 2)}[
            self.kind
        ]

    def _furthest(self, q: float, direction: int) -> Column:
        """Find an interval bound by binary search on the log scale, for scores with no closed-form inverse."""
        mu = col(self.point)

        def try_step(bound: Column, step: Column) -> Column:
            candidate = bound * exp(step)
            return when(
                unit_deviance(candidate, mu, self.power) <= q * q, candidate
            ).otherwise(bound)

        return aggregate(lit([direction * 32 / 2**i for i in range(52)]), mu, try_step)


@dataclass(frozen=True)
class Calibration:
    """The score quantile for each coverage level, computed from ``n_rows`` held-out rows."""

    score: ErrorScore
    n_rows: int
    quantiles: Mapping[float, float]

    def bounds(self, level: float) -> tuple[Column, Column]:
        """Return the lower and upper bounds of the prediction interval."""
        return self.score.bounds(self.quantiles[level])

    def covers(self, level: float) -> Column:
        """Return whether each row's outcome lies in its prediction interval."""
        return self.score.column() <= self.quantiles[level]

    def with_interval(self, df: DataFrame, level: float = 0.9) -> DataFrame:
        """Add ``lower_bound`` and ``upper_bound``."""
        return df.withColumns(
            dict(zip(("lower_bound", "upper_bound"), self.bounds(level)))
        )


def conformal_quantile(score_col: str, level: float) -> Column:
    """Aggregate running totals of n scores to the ceil((n + 1) * level)-th smallest, or infinity beyond rank n."""
    quotient, remainder = fraction_divmod(col("n_total") + 1, level)
    return coalesce(value_at(score_col, quotient + ceil(remainder) - 1), lit(math.inf))


def calibrate_each(
    df: DataFrame, scores: Sequence[ErrorScore], levels: Sequence[float]
) -> list[Calibration]:
    """Compute exact quantiles for several scores and coverage levels in one scan of the calibration set."""
    scores_df = df.select(
        explode_alternatives(
            {"number": i, "score": score.column()} for i, score in enumerate(scores)
        )
    )
    totals_df = running_totals(scores_df, ["score"], ["number"], around=levels)
    quantiles_df = totals_df.groupBy("number").agg(
        F.max("n_total"), *(conformal_quantile("score", p) for p in levels)
    )
    stats_by_score = {i: stats for i, *stats in quantiles_df.collect()}
    results = (
        stats_by_score.get(i, [0, *[math.inf] * len(levels)])
        for i in range(len(scores))
    )
    return [
        Calibration(score, n_rows, dict(zip(levels, qs)))
        for score, (n_rows, *qs) in zip(scores, results)
    ]


def calibrate(
    df: DataFrame,
    score: ErrorScore = ErrorScore(),
    levels: Sequence[float] = (0.8, 0.9, 0.95),
) -> Calibration:
    """Calibrate one score."""
    return calibrate_each(df, [score], levels)[0]


def with_premium_floors(df: DataFrame, calibration: Calibration) -> DataFrame:
    """Add two per-risk premium floors: the 95% upper bound, and max(80% upper bound, 1.5 * point prediction)."""
    practical_floor = greatest(
        1.5 * col(calibration.score.point), calibration.bounds(0.8)[1]
    )
    return df.withColumns(
        {
            "floor_conformal": calibration.bounds(0.95)[1],
            "floor_practical": practical_floor,
        }
    )


def with_referrals(
    intervals_df: DataFrame,
    relative_to: str | None = "point",
    width_quantile: float = 0.9,
) -> DataFrame:
    """Add each interval's relative or absolute ``width``, and flag those above ``width_quantile`` as ``referred``."""
    scale = greatest(relative_to, lit(1e-6)) if relative_to else lit(1.0)
    widths_df = intervals_df.withColumn(
        "width", (col("upper_bound") - col("lower_bound")) / scale
    )
    with_threshold_df = lookup_join(
        widths_df, quantiles(widths_df, "width", {"_limit": width_quantile}), ()
    )
    return with_threshold_df.withColumn("referred", col("width") > col("_limit")).drop(
        "_limit"
    )


def decile_coverage(
    df: DataFrame, covered: Mapping[str, Column], prediction_col: str = "point"
) -> DataFrame:
    """Return coverage by prediction decile per ``score_name``, and whether its minimum and spread are acceptable."""
    deciles_df = sums_by_quantile_bin(
        df, prediction_col, {name: hit.cast("int") for name, hit in covered.items()}
    )
    unpivoted_df = deciles_df.select(
        "*",
        explode_alternatives(
            {"score_name": name, "hits": col(name)} for name in covered
        ),
    )
    score_window = Window.partitionBy("score_name")
    coverage = col("hits") / col("n_rows")
    # Check the thresholds with integer arithmetic, so that rounding error cannot fail a spread of exactly 0.1.
    fraction = struct(
        coverage,
        *(col(name).cast("decimal(17, 0)").alias(name) for name in ("hits", "n_rows")),
    )
    low = F.min(fraction).over(score_window)
    high = F.max(fraction).over(score_window)
    spread = high["hits"] * low["n_rows"] - low["hits"] * high["n_rows"]
    within_max_spread = (
        100 * spread
        <= round(100 * MAX_COVERAGE_SPREAD) * high["n_rows"] * low["n_rows"]
    )
    meets_min_coverage = (
        100 * low["hits"] >= round(100 * MIN_DECILE_COVERAGE) * low["n_rows"]
    )
    return unpivoted_df.select(
        "score_name",
        col("bin_no").alias("decile"),
        "n_rows",
        coverage.alias("coverage"),
        (F.sum("hits").over(score_window) / F.sum("n_rows").over(score_window)).alias(
            "overall_coverage"
        ),
        (within_max_spread & meets_min_coverage).alias("gate_passed"),
    )


def coverage_by_sample_size(
    df: DataFrame,
    score: Column,
    is_calibration: Column,
    sample_sizes: Sequence[int],
    level: float = 0.9,
    n_resamples: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure test-set coverage when calibrating on all ``is_calibration`` rows, and on bootstrap resamples of them.

    A resample's quantile is the score at its k-th smallest sampled position. That uniform order statistic
    follows a Beta distribution, so a single Beta draw is exactly equivalent to a full resample.
    """
    sums = {"n": is_calibration.cast("int"), "tests": (~is_calibration).cast("int")}
    totals_df = running_totals(df.withColumn("score", score), ["score"], sums=sums)
    coverage_df = totals_df.withColumn(
        "coverage", try_divide(col("tests_before") + col("tests"), "tests_total")
    )
    rng = np.random.default_rng(seed)

    def build_resample_expr(size: int) -> Column:
        k = math.ceil(round((size + 1) * level, 9))
        positions = (
            rng.beta(k, size + 1 - k, n_resamples).tolist()
            if k <= size
            else [1.0] * n_resamples
        )
        coverage_sql = ", ".join(
            f"min(if(n_before + n > {pos}d * n_total, coverage, null))"
            for pos in positions
        )
        return expr(
            f"struct({size} as sample_size, array({coverage_sql}) as resamples)"
        )

    wide_df = coverage_df.agg(
        array(*map(build_resample_expr, sample_sizes)).alias("sizes"),
        conformal_quantile("coverage", level).alias("full_coverage"),
        F.sum("tests").alias("n_tests"),
    )
    # A quantile whose rank exceeds the calibration set size is infinite, so its coverage is 1.
    full_coverage, resampled_coverage = (
        when(col("n_tests") > 0, least(name, lit(1.0)))
        for name in ("full_coverage", "coverage")
    )
    return (
        wide_df.select("*", inline("sizes"))
        .withColumn("coverage", explode("resamples"))
        .groupBy("sample_size", full_coverage.alias("full_coverage"))
        .agg(
            avg(resampled_coverage).alias("mean_coverage"),
            stddev_pop(resampled_coverage).alias("sd_coverage"),
        )
    )
