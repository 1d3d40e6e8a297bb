"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barmill.analytics import queries as analytics
from barmill.dashboard import queries as dashboard
from barmill.models import queries as models
from barmill.plans import queries as plans
from barmill.quality import queries as quality
from barmill.similarity import queries as similarity
from barmill.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, dashboard, quality, analytics, similarity, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
