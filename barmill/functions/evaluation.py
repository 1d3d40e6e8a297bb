"""Helpers to avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct

Built = TypeVar("Built")


def built_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache the column expressions returned by ``build`` for the lifetime of the SparkContext.

    Building each expression node takes several JVM calls, which a stream would otherwise repeat in every micro-batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda _: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def evaluate_once(**columns: Column) -> Column:
    """Project the named ``columns`` through a generator so that downstream filters don't recompute them.

    The optimizer inlines a plain projection into every predicate that references it, but doesn't inline generators.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))
