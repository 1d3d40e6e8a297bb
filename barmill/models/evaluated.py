"""A model's predictions together with its evaluation metrics on held-out data."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

log = logging.getLogger(__name__)

_PROBABILITY_BINS = 100_000


@dataclass(frozen=True)
class EvaluationResult:
    """The predicted ``rows`` and the ``scores`` by metric name; a score is None if there was no data to evaluate."""

    rows: DataFrame
    scores: Mapping[str, float | None]


def report(
    model_name: str, predictions_df: DataFrame, scores: Mapping[str, float | None]
) -> EvaluationResult:
    """Log a model's scores and return them with its predictions."""
    log.info("Scores of the %s: %s", model_name, scores)
    return EvaluationResult(predictions_df, scores)


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Compute the area under the ROC curve, or return None unless both classes are present.

    Probabilities are finely binned, so only the per-bin counts need sorting. Ties count as half.
    """
    bins_df = df.groupBy(
        floor(col(probability_col) * _PROBABILITY_BINS).alias("step")
    ).agg(
        count_if(label_col).cast("double").alias("hits"),
        count_if(~col(label_col)).alias("misses"),
    )
    ranked_df = bins_df.withColumn(
        "outranked", F.sum("misses").over(Window.orderBy("step")) - col("misses") / 2
    )
    return ranked_df.selectExpr(
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses))"
    ).first()[0]
