"""Approximate monthly statistics for Bronze. Only fixed-size sketches are shuffled, never tickers or bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    trunc,
    xxhash64,
)

from barmill.operators.cleaning import valid_rows

# 2**14 HyperLogLog registers give a standard error below 1%.
_LOG_REGISTERS = 14

# The frequent-items sketch overcounts by at most 0.1% of a month's rows. A threshold midway between 0.5% and 1%
# reports every ticker at or above 1% and none below 0.5%. At most 200 tickers can reach 0.5%.
_TRACKED_TICKERS = 4096
_HEAVY_HITTER_THRESHOLD = 0.0075
_MAX_HEAVY_HITTERS = 200


def monthly_coverage(raw: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of tickers and bars among the valid rows."""
    keys = {"tickers": col("ticker"), "bars": xxhash64("ticker", "date")}
    monthly_sketches = (
        valid_rows(raw)
        .groupBy(trunc("run_date", "month").alias("month"))
        .agg(
            count("*").alias("valid_rows"),
            *(
                hll_sketch_agg(key, _LOG_REGISTERS).alias(f"{name}_sketch")
                for name, key in keys.items()
            ),
        )
    )
    sketches = {name: col(f"{name}_sketch") for name in keys}
    sketches |= {
        f"{name}_so_far": hll_union_agg(sketches[name]).over(Window.orderBy("month"))
        for name in keys
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    return monthly_sketches.select("month", "valid_rows", *estimates)


def find_heavy_hitters(raw: DataFrame) -> DataFrame:
    """Return tickers that account for about 1% or more of a month's raw rows, with their estimated row counts."""
    monthly_top_k = (
        raw.filter(col("ticker") != "")
        .groupBy(trunc("run_date", "month").alias("month"))
        .agg(
            count("*").alias("month_rows"),
            expr(
                f"approx_top_k(ticker, {_MAX_HEAVY_HITTERS}, {_TRACKED_TICKERS})"
            ).alias("frequent"),
        )
    )
    return (
        monthly_top_k.select(
            "month", "month_rows", inline("frequent").alias("ticker", "estimated_rows")
        )
        .filter(col("estimated_rows") >= col("month_rows") * _HEAVY_HITTER_THRESHOLD)
        .select("month", "ticker", "month_rows", "estimated_rows")
    )
