"""Sequential change detection using Page's cumulative sum (CUSUM, 1954).

Testing each period independently misses small persistent shifts and raises a false alarm in one period out of twenty.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, least, lit, struct, when


def with_cusum(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    shift: float,
    min_run_length: float,
) -> DataFrame:
    """Add CUSUM statistics that detect ``actual`` claims running at ``shift`` or ``1 / shift`` times ``expected``.

    ``evidence_high`` and ``evidence_low`` are Poisson log likelihood ratios, each summed from the start period that
    maximises it. A raised ``alarm`` is 'HIGH' or 'LOW', and ``alarm_since`` is that start period. For a calibrated
    model, the average run length to a false alarm is at least ``min_run_length`` periods (Lorden, 1971).

    Rows never depend on later periods, and periods with no expected claims contribute no evidence. The input has one
    row per group and period, so the number of periods bounds the size of each window partition.
    """
    if not (shift > 1 and min_run_length >= 1):
        raise ValueError(
            f"The shift must be above 1 and the quiet periods at least 1, not {shift} and {min_run_length}"
        )
    window = Window.partitionBy(*by).orderBy(period_col)
    input_cols = df.columns
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for side, ratio in (("high", shift), ("low", 1 / shift)):
        increment = col("actual") * math.log(ratio) - (ratio - 1) * col("expected")
        df = df.withColumn(
            "_total",
            F.sum(when(col("expected") > 0, increment).otherwise(0.0)).over(
                running_window
            ),
        )
        # Resetting the sum whenever it falls below 0 is equivalent to subtracting its running minimum.
        evidence = col("_total") - least(F.min("_total").over(running_window), lit(0.0))
        df = df.withColumn(f"evidence_{side}", evidence)
        df = df.withColumn("_afresh", lag(f"evidence_{side}", 1, 0.0).over(window) == 0)
        df = df.withColumn(
            f"_since_{side}",
            F.max(when(col("_afresh"), col(period_col))).over(running_window),
        )

    def build_alarm(side: str) -> Column:
        return struct(
            lit(side.upper()).alias("alarm"), col(f"_since_{side}").alias("alarm_since")
        )

    high = col("evidence_high")
    low = col("evidence_low")
    candidate_alarm = when(high >= low, build_alarm("high")).otherwise(
        build_alarm("low")
    )
    alarm = when(greatest(high, low) > math.log(2 * min_run_length), candidate_alarm)
    return df.withColumn("_raised", alarm).select(*input_cols, high, low, "_raised.*")
