"""Linear models fitted with MLlib and scored as plain column expressions."""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

# A small L2 penalty keeps the fit well defined when features are constant or collinear.
_RIDGE = 1e-5

# Partial sums are merged in nondeterministic order, adding floating-point noise. Rounding makes the fit reproducible.
_WEIGHT_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """Weights by feature column and an intercept. The defaults represent an untrained model."""

    weights: Mapping[str, float] = field(default_factory=dict)
    intercept: float = 0.0

    def score(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))


def _fit(
    estimator, df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    if df.isEmpty():
        return LinearModel()
    train_df = df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = estimator.fit(train_df)
    if (iterations := model.summary.totalIterations) >= estimator.getMaxIter():
        warnings.warn(
            f"The fit hasn't settled after {iterations} passes.",
            RuntimeWarning,
            stacklevel=3,
        )
    weights = model.coefficients.toArray().round(_WEIGHT_PLACES).tolist()
    return LinearModel(
        dict(zip(feature_cols, weights)), round(model.intercept, _WEIGHT_PLACES)
    )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    """Fit a linear regression using the normal equations, in one pass over ``df``."""
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE), df, feature_cols, label
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label: Column, max_passes: int = 100
) -> LinearModel:
    """Fit a logistic regression on a boolean ``label``. Warn if it reaches ``max_passes`` iterations."""
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE, maxIter=max_passes, tol=1e-4
    )
    return _fit(estimator, df, feature_cols, label)
