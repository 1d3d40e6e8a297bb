"""Sorting, exact row numbers and medians for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from barmill.session import materialize


def shuffle_and_sort(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort like ``orderBy``, for input that is more expensive to recompute than to shuffle.

    A global sort reads its input twice, first to sample range boundaries. Shuffling first avoids recomputing it.
    """
    return df.hint("rebalance").orderBy(*order_by)


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` (1-based row number by ``order_by``) and ``group_size`` per group of non-null ``within`` keys.

    ``row_number`` would move each group to a single task. Instead, a range sort spreads the rows evenly
    across partitions, regardless of group. Rows are numbered within each partition, then offset by the
    cumulative partition row counts. The sorted rows are materialized because range boundaries are
    sampled and could change on recomputation.
    """
    sorted_df = materialize(
        shuffle_and_sort(df, *within, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*within, "_slice").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    group_window = Window.partitionBy(*within)
    offsets = partition_stats.select(
        *within,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined = sorted_df.join(offsets, [*within, "_slice"])
    return joined.select(
        *df.columns, (col("_row") + col("_shift")).alias("position"), "group_size"
    )


def median_from_positions(column: str) -> Column:
    """Return an aggregate for the exact median of a group that ``with_position`` has numbered by ``column``."""
    is_median_row = F.abs(col("position") * 2 - col("group_size") - 1) <= 1
    return avg(when(is_median_row, col(column)))
