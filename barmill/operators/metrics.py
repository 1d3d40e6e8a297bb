"""Metrics collected during a write, avoiding a second scan of the data."""

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class ObservedDataFrame:
    """A DataFrame wrapper that collects aggregate metrics while an action runs on ``rows``."""

    def __init__(self, rows: DataFrame, /, **aggregates: Column):
        self._unobserved = rows
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    def values(self) -> dict[str, Any]:
        """Return the metrics by name. Must be called after the action has run."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Adaptive query execution (AQE) prunes empty branches from the plan, along with their metrics.
            return self._unobserved.agg(*self._aggregates).first().asDict()
