"""Checkpoints and joins for corpus-sized tables. Every broadcast here has a fixed size limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from barmill.operators.metrics import ObservedDataFrame
from barmill.session import materialize, preferring

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_TASK = 500_000

BROADCAST_ROWS = 100_000
HARMLESS_USES = 100
FILTER_WORDS = 1 << 20


def materialize_and_count(
    df: DataFrame, rows_per_task: int = _NARROW_ROWS_PER_TASK, **counts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` like ``settle``, also returning the ``rows`` count and any ``counts`` from the same pass."""
    spark = df.sparkSession
    observed = ObservedDataFrame(df, rows=count("*"), **counts)
    with preferring(spark, _DROP_SHUFFLE_FILES, "true"):
        df = observed.rows.select("*")
    materialized = materialize(df)
    metrics = observed.values()
    return (
        materialized.coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                metrics["rows"] // rows_per_task + 1,
            )
        ),
        metrics,
    )


def settle(df: DataFrame, rows_per_task: int = _NARROW_ROWS_PER_TASK) -> DataFrame:
    """Materialize ``df`` to the shared directory and immediately clean up its shuffle files.

    Many steps keep only a small fraction of their input, so the result is coalesced according to its row count.
    """
    return materialize_and_count(df, rows_per_task)[0]


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize a narrow ``df`` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    materialized, metrics = materialize_and_count(df)
    return materialized.hint(
        "broadcast" if metrics["rows"] <= BROADCAST_ROWS else "merge"
    )


def _materialize_and_find_hot_keys(
    lookup: DataFrame, count_col: str
) -> tuple[DataFrame, int, DataFrame]:
    """Return the materialized ``lookup``, its row count, and the rows of up to ``BROADCAST_ROWS`` hottest keys."""
    is_hot = col(count_col) > HARMLESS_USES
    lookup, metrics = materialize_and_count(lookup, hot=count_if(is_hot))
    hot = (
        lookup.filter(is_hot)
        if metrics["hot"] <= BROADCAST_ROWS
        else lookup.orderBy(desc(count_col)).limit(BROADCAST_ROWS)
    )
    return lookup, metrics["rows"], hot


def _skew_join(df: DataFrame, lookup: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """Left join to ``lookup``, broadcasting its ``hot`` entries and salting the matching rows across all tasks."""
    value_cols = lookup.drop(key).columns
    hot = hot.select(key, struct(*value_cols).alias("_hot"))
    cold = lookup.select(col(key).alias("_key"), struct(*value_cols).alias("_cold"))
    salt = when(isnull("_hot"), F.hash(key)).otherwise(F.hash(*df.columns))
    join_condition = (col(key) == col("_key")) & (salt == F.hash("_key"))
    joined = df.join(broadcast(hot), key, "left").join(
        cold.hint("merge"), join_condition, "left"
    )
    return joined.select(
        *df.columns,
        *(coalesce("_hot", "_cold")[name].alias(name) for name in value_cols),
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Left join to a ``lookup`` with one row per non-null ``key`` and the key's frequency in ``df`` in ``count_col``.

    A small lookup table is broadcast in full. For a larger one, only the hot keys are broadcast, and their rows are
    salted across all tasks. As a result, no key sends more than ``1 / BROADCAST_ROWS`` of the rows to one task.
    """
    lookup, num_rows, hot = _materialize_and_find_hot_keys(lookup, count_col)
    if num_rows <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, "left").select(
            *df.columns, *lookup.drop(key).columns
        )
    return _skew_join(df, lookup, hot, key)


def bloom_inner_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join to a ``lookup`` (see ``lookup_join``) that few rows match. Bloom filter misses skip the shuffle."""
    lookup, _, hot = _materialize_and_find_hot_keys(lookup, count_col)
    return _skew_join(
        split_by_bloom_filter(df, lookup, key)[0], lookup, hot, key
    ).filter(isnotnull(count_col))


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, using a Bloom filter of the keys in ``lookup``."""
    word_idx = xxhash64(key).bitwiseAND(FILTER_WORDS - 1).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))")
    bloom_filter = lookup.groupBy(word_idx).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_idx).join(broadcast(bloom_filter), "_word", "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)


def bloom_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a wide ``df`` to a materialized ``lookup`` that few rows match. Bloom filter misses skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(df, lookup, key)
    return candidates.join(lookup.hint("merge"), key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def bloom_semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi join a wide ``df`` to a materialized ``lookup`` that few rows match. Bloom filter misses skip the shuffle."""
    return split_by_bloom_filter(df, lookup, key)[0].join(
        lookup.select(key).distinct().hint("merge"), key, "semi"
    )
