"""Data skew handling: hot key detection, repartitioning, and salted joins and aggregations."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from barmill.session import materialize

SALT_BUCKETS = 1024
BROADCAST_ROWS = 1_000_000

# A key with at most this many rows is cheap for one task to process, regardless of its share of the table.
HARMLESS_ROWS = 5_000

# Number of rows that a task can sort repeatedly without spilling.
ROWS_PER_TASK = 400_000


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the ``key`` values whose row count exceeds both ``HARMLESS_ROWS`` and the average shuffle partition size.

    There are always fewer hot keys than shuffle partitions. Only the key column is scanned.
    """
    num_partitions = _shuffle_partitions(rows)
    key_counts = rows.filter(isnotnull(key)).groupBy(key).count()
    top_keys = (
        key_counts.filter(col("count") > HARMLESS_ROWS)
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    avg_partition_rows = rows.count() / num_partitions if top_keys else 0
    return [value for value, row_count in top_keys if row_count > avg_partition_rows]


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before a step that multiplies rows or work.

    AQE sizes tasks by their input and would coalesce partitions without an explicit partition count.
    """
    return rows.repartition(_shuffle_partitions(rows), *keys)


def repartition_by_row_count(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Repartition by ``key``, scaling the number of partitions with the estimated row ``count`` to limit task size.

    AQE sizes tasks by compressed bytes, which greatly underestimates the memory needed for consecutive sorts.
    """
    if count <= ROWS_PER_TASK:
        return rows.repartition(key)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * math.ceil(count / ROWS_PER_TASK / cores), key)


def ensure_partitioned_by(rows: DataFrame, key: str) -> DataFrame:
    """Partition ``rows`` by ``key``, shuffling only if they aren't already partitioned by it.

    A window accepts any existing partition count for its key, whereas ``repartition`` enforces its own.
    """
    return (
        rows.withColumn("_rows", F.count("*").over(Window.partitionBy(key)))
        .filter("_rows > 0")
        .drop("_rows")
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits in one task, making shuffle cost negligible. The input should be cheap to count."""
    return rows.count() <= ROWS_PER_TASK


def fits_broadcast(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Return whether ``rows`` is small enough to broadcast. The input should be narrow and materialized."""
    return rows.count() <= max_rows


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize and count a narrow DataFrame, then hint a broadcast join if it is small, else a sort-merge join."""
    rows = materialize(rows)
    return broadcast(rows) if fits_broadcast(rows, max_rows) else rows.hint("merge")


def _with_salted_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    partial_agg: Column,
    final_agg: Callable[[str], Column],
    name: str,
) -> DataFrame:
    """Add a group-level aggregate to each row using two-stage salted aggregation. Expects distinct ``rows``.

    A window over ``keys`` would process each group in a single task. Instead, each group is salted into buckets,
    only the partial aggregates are merged, and the result is joined back on the keys and salt.
    """
    salted = rows.withColumn(
        "_salt", xxhash64(*rows.columns).bitwiseAND(SALT_BUCKETS - 1)
    )
    bucket_aggs = salted.groupBy(*keys, "_salt").agg(partial_agg.alias(name))
    group_aggs = bucket_aggs.withColumn(
        name, final_agg(name).over(Window.partitionBy(*keys))
    )
    return salted.join(group_aggs, [*keys, "_salt"]).select(*rows.columns, name)


def with_group_extreme(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[str], Column],
    column: str,
    name: str,
) -> DataFrame:
    """Add the group's ``agg_fn`` (``F.min`` or ``F.max``) of ``column`` to each row. Expects distinct ``rows``."""
    return _with_salted_aggregate(rows, keys, agg_fn(column), agg_fn, name)


def with_group_size(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the group's row count to each row. Expects distinct ``rows``."""
    return _with_salted_aggregate(rows, keys, F.count("*"), F.sum, name)


def fan_out_join(
    requests: DataFrame,
    lookup: DataFrame,
    key: str,
    request_id: str,
    requests_per_piece: int = 250,
) -> DataFrame:
    """Run a salted inner join on ``key``, where ``lookup`` rows per key are bounded but ``requests`` may be skewed.

    Requests for a hot key are hashed into salt buckets by ``request_id``, and only that key's lookup rows are
    replicated to each bucket.
    """
    salt_counts = requests.groupBy(key).agg(
        ceil(F.count("*") / requests_per_piece).alias("_pieces")
    )
    hot_keys = broadcast_if_small(salt_counts.filter(col("_pieces") > 1))
    salted = requests.join(hot_keys, key, "left").withColumn(
        "_piece", pmod(xxhash64(request_id), coalesce("_pieces", lit(1)))
    )
    replicated = lookup.join(salt_counts, key).withColumn(
        "_piece", explode(expr("sequence(0, _pieces - 1)"))
    )
    join_sides = [
        repartition_for_fan_out(side.drop("_pieces"), key, "_piece")
        for side in (salted, replicated)
    ]
    return join_sides[0].join(join_sides[1], [key, "_piece"]).drop("_piece")
