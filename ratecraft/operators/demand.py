"""Demand models and per-policy price optimisation.

``p_demand`` is a policy's probability of sale at its ``technical_price``, and ``elasticity`` is the slope of log
demand against log price at that point. The two models differ in how they extrapolate to other prices.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, log

Policies = Mapping[str, np.ndarray]


class LogLinearDemand:
    """Constant-elasticity demand model. Demand is not capped at 1."""

    @staticmethod
    def column(price: Column) -> Column:
        """Return demand at ``price`` as a column expression."""
        return col("p_demand") * (price / col("technical_price")) ** col("elasticity")

    @staticmethod
    def at(policies: Policies, price: np.ndarray) -> np.ndarray:
        """Compute demand at ``price`` for a batch of policies."""
        return (
            policies["p_demand"]
            * (price / policies["technical_price"]) ** policies["elasticity"]
        )

    @classmethod
    def best_price(
        cls, policies: Policies, cost: np.ndarray, risk: np.ndarray
    ) -> np.ndarray:
        """Return the price within bounds that maximises ``(price - cost) * demand - risk * demand**2 / 2``."""
        low = policies["min_price"]
        high = policies["max_price"]
        elasticity = policies["elasticity"]
        is_elastic = elasticity < -1
        marginal_revenue_ratio = np.where(is_elastic, 1 + 1 / elasticity, 1.0)
        price = np.clip(cost / marginal_revenue_ratio, low, high)
        for _ in range(30 if risk.any() else 0):
            risk_charge = risk * cls.at(policies, price)
            newton_step = (cost + risk_charge - marginal_revenue_ratio * price) / (
                marginal_revenue_ratio - risk_charge * elasticity / price
            )
            previous_price = price
            price = np.clip(price + newton_step, low, high)
            if np.allclose(price, previous_price, rtol=1e-7, atol=0):
                break
        inelastic_policies = {
            name: values[~is_elastic] for name, values in policies.items()
        }
        price[~is_elastic] = cls._better_bound(
            inelastic_policies, cost[~is_elastic], risk[~is_elastic]
        )
        return price

    @classmethod
    def _better_bound(
        cls, policies: Policies, cost: np.ndarray, risk: np.ndarray
    ) -> np.ndarray:
        """Return the better price bound, optimal for inelastic demand. Interpolate near ties to keep totals continuous."""
        low = policies["min_price"]
        high = policies["max_price"]
        max_demand = cls.at(policies, low)
        min_demand = cls.at(policies, high)
        low_price_gain = (
            (low - cost) * max_demand
            - (high - cost) * min_demand
            - risk * (max_demand**2 - min_demand**2) / 2
        )
        tie_tolerance = np.maximum(1e-3 * low * (max_demand - min_demand), 1e-12)
        return high - (high - low) * np.clip(low_price_gain / tie_tolerance, 0, 1)


class LogisticDemand:
    """Demand model whose log-odds are linear in price. ``p_demand`` must lie strictly between 0 and 1."""

    @staticmethod
    def column(price: Column) -> Column:
        """Return demand at ``price`` as a column expression."""
        p = col("p_demand")
        log_odds = log(p / (1 - p)) + col("elasticity") * (
            price / col("technical_price") - 1
        ) / (1 - p)
        return 1 / (1 + exp(-log_odds))

    @staticmethod
    def _log_odds(
        policies: Policies, price: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        p = policies["p_demand"]
        technical_price = policies["technical_price"]
        slope = policies["elasticity"] / (technical_price * (1 - p))
        return np.log(p / (1 - p)) + slope * (price - technical_price), slope

    @classmethod
    def at(cls, policies: Policies, price: np.ndarray) -> np.ndarray:
        """Compute demand at ``price`` for a batch of policies."""
        return np.exp(-np.logaddexp(0, -cls._log_odds(policies, price)[0]))

    @classmethod
    def best_price(
        cls, policies: Policies, cost: np.ndarray, risk: np.ndarray
    ) -> np.ndarray:
        """Maximise the same objective as ``LogLinearDemand.best_price``, using bisection since it is unimodal here."""
        low = policies["min_price"]
        high = policies["max_price"]
        for _ in range(50):
            price = (low + high) / 2
            log_odds, slope = cls._log_odds(policies, price)
            odds = np.exp(np.minimum(log_odds, 500))
            above_optimum = price + (1 + odds) / slope > cost + risk * odds / (1 + odds)
            low = np.where(above_optimum, low, price)
            high = np.where(above_optimum, price, high)
        return (low + high) / 2


DEMAND_MODELS = {"log_linear": LogLinearDemand, "logistic": LogisticDemand}
