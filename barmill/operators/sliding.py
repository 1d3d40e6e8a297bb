"""Sliding-window min, max and moments in constant time per bar, regardless of window size.

Prefix sum differences can't produce maxima and lose precision for variances. Instead, the history is
split into window-sized blocks, so that every window is a suffix of one block followed by a prefix of
the next (van Herk 1992; Gil and Werman 1993). Both parts are expanding frames, which Spark updates
incrementally, and their results are merged without subtracting running sums.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

Aggregates = Callable[[Callable[[str], Column]], Mapping[str, Column]]

# Each row is sorted in both its own block and the next, which doubles the rows that a task must hold.
SLIDING_FAN_OUT = 2


def _with_partial_window_aggregates(
    df: DataFrame,
    position: str,
    look_back: int,
    build_aggs: Aggregates,
    include_current: bool,
) -> DataFrame:
    """Add partial aggregates over each ticker's rows from ``look_back`` positions before each row up to that row.

    ``position`` names an integer column that is unique within a ticker. ``build_aggs`` takes a column accessor
    and returns aggregate expressions by name. Each is added as ``old_<name>`` for the part of the window in
    the previous block, and as ``new_<name>`` for the part in the current block.
    """
    # Replicate each row into the next block, at the last position whose window still includes it.
    sort_position = col(position) + col("_visiting").cast("int") * look_back
    replicated = df.withColumn("_visiting", explode(lit([False, True]))).withColumns(
        {"_block": floor(sort_position / look_back), "_place": sort_position}
    )
    is_replica = col("_visiting")
    block_window = Window.partitionBy("ticker", "_block")
    backward = block_window.orderBy(desc("_place"), is_replica.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward = block_window.orderBy("_place").rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    previous_aggs = build_aggs(lambda name: when(is_replica, col(name)))
    return (
        replicated.withColumns(
            {
                f"old_{name}": aggregate.over(backward)
                for name, aggregate in previous_aggs.items()
            }
        )
        .filter(~is_replica)
        .withColumns(
            {
                f"new_{name}": aggregate.over(forward)
                for name, aggregate in build_aggs(col).items()
            }
        )
    )


def with_prior_extremes(bars: DataFrame, column: str, days: int) -> DataFrame:
    """Add ``earlier_high`` and ``earlier_low``: each ticker's max and min ``column`` over the prior ``days`` days."""

    def build_aggs(get_column):
        return {"high": F.max(get_column(column)), "low": F.min(get_column(column))}

    partials = _with_partial_window_aggregates(
        bars.withColumn("_day", unix_date("date")), "_day", days, build_aggs, False
    )
    return partials.select(
        *bars.columns,
        greatest("old_high", "new_high").alias("earlier_high"),
        least("old_low", "new_low").alias("earlier_low"),
    )


def with_trailing_moments(
    df: DataFrame, columns: Sequence[str], position: str, window_size: int, name: str
) -> DataFrame:
    """Add a struct column ``name`` with the moments of ``columns`` over each ticker's last ``window_size`` positions.

    Its fields are ``count``, ``mean_<a>`` for each column, and the population covariance ``cov_<a>_<b>``
    for each pair, which is exactly 0 if a column is constant. The columns must be null in the same rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))

    def build_aggs(get_column):
        return {
            "count": count(get_column(columns[0])),
            **{f"mean_{a}": avg(get_column(a)) for a in columns},
            **{f"any_{a}": F.max(get_column(a)) for a in columns},
            **{
                f"cov_{a}_{b}": covar_pop(get_column(a), get_column(b))
                for a, b in pairs
            },
        }

    # Floating-point error in the mean of identical values would give a constant column a nonzero variance.
    means = {
        f"{part}_mean_{a}": expr(
            f"IF({part}_cov_{a}_{a} = 0, {part}_any_{a}, {part}_mean_{a})"
        )
        for part in ("old", "new")
        for a in columns
    }

    # Merge the two partial aggregates as in Chan, Golub and LeVeque (1979).
    old_weight = "try_divide(old_count, old_count + new_count)"
    delta = {a: f"coalesce(old_mean_{a} - new_mean_{a}, 0)" for a in columns}
    fields = ["old_count + new_count AS count"]
    fields += [
        f"coalesce(new_mean_{a} + {old_weight} * {delta[a]}, old_mean_{a}) AS mean_{a}"
        for a in columns
    ]
    fields += [
        f"{old_weight} * coalesce(old_cov_{a}_{b}, 0) + (1 - {old_weight})"
        f" * (coalesce(new_cov_{a}_{b}, 0) + {old_weight} * {delta[a]} * {delta[b]}) AS cov_{a}_{b}"
        for a, b in pairs
    ]
    partials = _with_partial_window_aggregates(
        df, position, window_size - 1, build_aggs, True
    ).withColumns(means)
    return partials.selectExpr(*df.columns, f"struct({', '.join(fields)}) AS {name}")
