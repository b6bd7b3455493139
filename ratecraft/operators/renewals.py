"""Per-policy renewal pricing capped at the equivalent new business price (ENBP), and ENBP compliance auditing."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, struct, try_divide, when

from ratecraft.functions.columns import clip

PENNY = 0.01


def with_enbp_audit(
    offers: DataFrame, price_col: str, ceiling_col: str = "enbp"
) -> DataFrame:
    """Add ``margin``, ``compliant``, ``at_ceiling`` and ``pct_above``; all are null unless the ceiling is positive."""
    margin = col("margin")
    headroom = when(col(ceiling_col) > 0, F.round(col(ceiling_col) - col(price_col), 6))
    return offers.withColumn("margin", headroom).withColumns(
        {
            "compliant": margin >= -PENNY,
            "at_ceiling": F.abs(margin) <= PENNY,
            "pct_above": try_divide(
                100 * clip(-margin, 0.0, float("inf")), ceiling_col
            ),
        }
    )


def with_best_renewal_price(
    offers: DataFrame,
    objective: str = "profit",
    floor_loading: float = 1.0,
    n_prices: int = 50,
) -> DataFrame:
    """Add the most profitable price on an evenly spaced grid from ``tech_prem`` to ``enbp``, and its expected results.

    ``base_prob`` is the renewal probability at ``offer_price``, and ``cate`` is the change in that
    probability per unit of log price. Ties resolve to the lowest price, and the ceiling overrides the floor.
    ``objective="retention"`` maximises the renewal probability instead.
    ``floor_loading`` raises the price floor to that multiple of ``tech_prem``.
    """
    if objective not in ("profit", "retention"):
        raise ValueError(f"The objective is 'profit' or 'retention', not {objective!r}")
    input_cols = ["tech_prem", "enbp", "offer_price", "base_prob", "cate"]

    # Spark interprets higher-order array functions element by element, which is far slower than a vectorised UDF.
    @pandas_udf(
        "optimal_price double, renewal_prob double, expected_profit double, enbp_headroom double"
    )
    def search_price_grid(batch: pd.DataFrame) -> pd.DataFrame:
        cost, ceiling, offer_price, base_prob, cate = batch[input_cols].to_numpy().T
        prices = np.linspace(
            np.minimum(floor_loading * cost, ceiling), ceiling, n_prices
        )
        renewal_probs = np.clip(base_prob + cate * np.log(prices / offer_price), 0, 1)
        profits = (prices - cost) * renewal_probs
        best_idx = (profits if objective == "profit" else renewal_probs).argmax(
            axis=0
        ), np.arange(len(batch))
        results = {
            "optimal_price": prices[best_idx],
            "renewal_prob": renewal_probs[best_idx],
            "expected_profit": profits[best_idx],
        }
        return pd.DataFrame(results | {"enbp_headroom": ceiling - prices[best_idx]})

    return offers.withColumn("_best", search_price_grid(struct(*input_cols))).select(
        *offers.columns, "_best.*"
    )
