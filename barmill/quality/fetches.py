"""Reports on when bars were fetched and how they changed between fetches.

Each report uses a window partitioned by bar or ticker. Frequently polled tickers can have an unbounded number of
fetches, so hot keys too large for one task take a skew-safe path that produces the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    try_divide,
    when,
)

from barmill.functions.clock import SECOND, from_micros, to_micros
from barmill.functions.evaluation import evaluate_once
from barmill.functions.parsing import parse_fetch_time
from barmill.operators.cleaning import valid_rows
from barmill.operators.ordering import median_from_positions
from barmill.operators.skew import find_hot_keys, with_group_extreme
from barmill.quality import polled_fetches
from barmill.schemas import BAR_KEY

Step = Callable[[DataFrame], DataFrame]


def _valid_timestamped_fetches(raw: DataFrame) -> DataFrame:
    """Select the bar key, ``close``, ``volume`` and fetch ``time`` from valid rows with a parseable fetch time."""
    fetch_time = evaluate_once(time=parse_fetch_time(col("ingest_ts")))
    return (
        valid_rows(raw)
        .select(*BAR_KEY, "close", "volume", fetch_time)
        .filter(isnotnull("time"))
    )


def _apply_with_skew_split(
    raw: DataFrame, default_step: Step, hot_key_step: Step
) -> DataFrame:
    """Apply ``hot_key_step`` to the fetches of hot tickers and ``default_step`` to all others."""
    hot_tickers = find_hot_keys(raw, "ticker")
    if not hot_tickers:
        return default_step(_valid_timestamped_fetches(raw))
    is_hot = col("ticker").isin(hot_tickers)
    return default_step(_valid_timestamped_fetches(raw.filter(~is_hot))).unionByName(
        hot_key_step(_valid_timestamped_fetches(raw.filter(is_hot)))
    )


def _build_versions(fetches: DataFrame) -> DataFrame:
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("time", "close", "volume")
    quote = struct("close", "volume")
    return (
        fetches.withColumn(
            "outdone", lead("time").over(bar_window).eqNullSafe(col("time"))
        )
        .filter("NOT outdone")
        .withColumn("repeats", lag(quote).over(bar_window).eqNullSafe(quote))
        .filter("NOT repeats")
        .select(
            *BAR_KEY,
            row_number().over(bar_window).cast("bigint").alias("version"),
            "close",
            "volume",
            col("time").alias("valid_from"),
            lead("time").over(bar_window).alias("valid_to"),
        )
    )


def build_revision_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar's close and volume, with a validity interval per version."""
    return _apply_with_skew_split(raw, _build_versions, polled_fetches.versions)


def early_fetch_error(raw: DataFrame) -> DataFrame:
    """Measure how far same-day fetches deviate from their bar's last fetch of that day, by hour of day."""

    def select_same_day_fetches(fetches: DataFrame) -> DataFrame:
        fetch = struct("time", "close", "volume").alias("fetch")
        return fetches.filter(col("time").cast("date") == col("date")).select(
            *BAR_KEY, fetch
        )

    def with_final_fetch(fetches: DataFrame) -> DataFrame:
        deduplicated = select_same_day_fetches(fetches).repartition(*BAR_KEY).distinct()
        return deduplicated.withColumn(
            "final", F.max("fetch").over(Window.partitionBy(*BAR_KEY))
        )

    def with_final_fetch_skewed(fetches: DataFrame) -> DataFrame:
        return with_group_extreme(
            select_same_day_fetches(fetches).distinct(),
            BAR_KEY,
            F.max,
            "fetch",
            "final",
        )

    current, final = col("fetch"), col("final")
    return (
        _apply_with_skew_split(raw, with_final_fetch, with_final_fetch_skewed)
        .groupBy(hour(current.time).alias("hour"))
        .agg(
            count("*").alias("fetches"),
            count_if(
                (current.close != final.close) | (current.volume != final.volume)
            ).alias("unfinished"),
            avg(F.abs(current.close - final.close) / final.close * 100).alias(
                "mean_close_error_pct"
            ),
            avg(try_divide(current.volume, final.volume)).alias("mean_volume_share"),
        )
    )


def freshness(raw: DataFrame) -> DataFrame:
    """Return each ticker's fetch count and its median and longest interval between consecutive fetches."""
    start, interval = col("start"), col("wait")

    def summarize_intervals(intervals: DataFrame, median: Column) -> DataFrame:
        longest = F.max(
            when(interval.isNotNull(), struct(interval, (-start).alias("earliness")))
        )
        return intervals.groupBy("ticker").agg(
            count("*").alias("fetches"),
            from_micros(F.min(start)).alias("first_fetch"),
            from_micros(F.max(start)).alias("last_fetch"),
            (median / SECOND).alias("median_wait_s"),
            (longest.wait / SECOND).alias("longest_wait_s"),
            from_micros(-longest.earliness).alias("longest_wait_from"),
        )

    def compute_freshness(fetches: DataFrame) -> DataFrame:
        fetch_times = fetches.select("ticker", to_micros(col("time")).alias("start"))
        intervals = fetch_times.withColumn(
            "wait",
            lead(start).over(Window.partitionBy("ticker").orderBy(start)) - start,
        )
        return summarize_intervals(
            intervals.filter(~interval.eqNullSafe(0)), F.median(interval)
        )

    def compute_freshness_skewed(fetches: DataFrame) -> DataFrame:
        return summarize_intervals(
            polled_fetches.rank_fetch_intervals(fetches), median_from_positions("wait")
        )

    return _apply_with_skew_split(raw, compute_freshness, compute_freshness_skewed)
