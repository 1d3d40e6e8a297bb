"""Key-based deduplication, upserts and change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from barmill.operators.skew import broadcast_if_small


class DuplicateKeyError(ValueError):
    """Raised when a table that must be unique by key contains duplicate keys."""


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the greatest row per key by ``order_by``, with null sorting lowest and NaN highest.

    The remaining columns break ties, so the result is independent of input order. As this is an
    aggregation, each input task shuffles only one row per key, regardless of the number of duplicates.
    """
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tie_breakers)).alias("_best")
    )
    return max_rows.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge both inputs, keeping the incoming row on a key conflict. Each input must be unique by key."""
    return incoming.unionByName(stored.join(incoming, list(keys), "left_anti"))


def insert_missing(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge both inputs, keeping the stored row on a key conflict. Each input must be unique by key."""
    return upsert(incoming, stored, keys)


def split_at_first_change(
    stored: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the stored bars into those before their ticker's earliest date in ``changes`` and those on or after it.

    Tickers without changes go in the first part. Only the second part can share a key with ``changes``, so the
    first can skip the join and its shuffle.
    """
    first_changes = broadcast_if_small(
        changes.groupBy("ticker").agg(F.min("date").alias("_first"))
    )
    joined = stored.join(first_changes, "ticker", "left")
    is_affected = expr("(date >= _first) <=> true")
    return joined.filter(~is_affected).select(*stored.columns), joined.filter(
        is_affected
    ).select(*stored.columns)


def changed_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that an upsert must write, with ``action`` set to 'inserted' or 'updated'."""
    values = struct(*(name for name in incoming.columns if name not in keys))
    stored_values = col("_before")
    return (
        incoming.join(stored.select(*keys, values.alias("_before")), list(keys), "left")
        .filter(~stored_values.eqNullSafe(values))
        .select(
            *incoming.columns,
            when(stored_values.isNull(), "inserted")
            .otherwise("updated")
            .alias("action"),
        )
    )
