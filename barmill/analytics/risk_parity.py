"""Risk parity weights, at which every sector contributes equally to portfolio risk."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from barmill.analytics.sectors import daily_returns

MIN_DAYS = 30

_TOLERANCE = 1e-7
_SCHEMA = "year int, sector string, weight double, portfolio_volatility_pct double"


def equal_risk_weights(
    covariance: np.ndarray, max_steps: int = 500
) -> np.ndarray | None:
    """Return positive equal-risk-contribution weights that sum to 1, or None if no solution exists.

    Minimizes the convex function ``x'Cx / 2 - sum(log x)`` with the damped Newton method (Spinu 2013).
    It has no minimum if and only if a zero-variance long-only portfolio exists. Raises ``ArithmeticError`` if
    the solver neither converges nor detects such a portfolio within ``max_steps`` iterations.
    """
    stddev = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddev, stddev)
    scaled_weights = np.ones(len(stddev))
    for _ in range(max_steps):
        residual = scaled_weights * (correlation @ scaled_weights) - 1
        hessian = correlation * np.outer(scaled_weights, scaled_weights) + np.eye(
            len(scaled_weights)
        )
        step = np.linalg.solve(hessian, residual)
        scaled_weights *= 1 - step / (1 + np.sqrt(abs(step @ residual)))
        if np.abs(residual).max() < _TOLERANCE:
            weights = scaled_weights / stddev
            return weights / weights.sum()
        # The weights diverge along a zero-variance portfolio; stop once rounding error alone exceeds the tolerance.
        if not scaled_weights.max() ** 2 * np.finfo(float).eps < _TOLERANCE:
            return None
    raise ArithmeticError(
        f"The equal-risk weights haven't settled after {max_steps} steps."
    )


def _compute_yearly_weights(days: pd.DataFrame) -> pd.DataFrame:
    returns = days.pivot(index="date", columns="sector", values="mean_return").fillna(
        0.0
    )
    returns = returns.loc[:, (returns.nunique() > 1) & (len(returns) >= MIN_DAYS)]
    weights = None if returns.empty else equal_risk_weights(returns.cov().to_numpy())
    volatility = None if weights is None else 100 * (returns @ weights).std()
    sectors = pd.DataFrame({"year": days["year"].iloc[0], "sector": returns.columns})
    return sectors.assign(weight=weights, portfolio_volatility_pct=volatility)


def risk_parity(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each year's risk parity sector weights and the resulting portfolio's daily volatility.

    Spark aggregates the bars to one mean per sector and day, so only that small table is passed to the solver.
    """
    sector_returns = daily_returns(bars, funds).withColumn("year", year("date"))
    return sector_returns.groupBy("year").applyInPandas(
        _compute_yearly_weights, _SCHEMA
    )
