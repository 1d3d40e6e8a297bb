"""Silver quality reports: duplicate, late, stale and inconsistent bars, Bronze reconciliation and restatement impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from barmill.functions.indicators import nan_to_null
from barmill.operators.bars import aggregate_streaks
from barmill.operators.cleaning import RUN_KEY, clean, valid_rows
from barmill.operators.kpis import with_kpis
from barmill.operators.skew import find_hot_keys, repartition_by_row_count
from barmill.operators.trading_calendar import TradingCalendar
from barmill.schemas import BAR_KEY, BAR_VALUES
from barmill.session import materialize

MIN_STALE_BARS = 5

# Maps each count column of the restatement report to the KPI columns it compares.
_RESTATED_KPIS = {
    "returns_changed": ("daily_return_pct", "monthly_return_pct"),
    "averages_changed": ("ma_50", "ma_200"),
    "signals_changed": ("ma_signal",),
    "spikes_changed": ("volume_spike",),
}


def _has_multiple_values(name: str) -> Column:
    """Build an aggregate that checks whether a column has more than one distinct value, including null and NaN."""
    return ~F.min(name).eqNullSafe(F.max(name)) | count(name).between(1, count("*") - 1)


def duplicate_keys(silver_df: DataFrame) -> DataFrame:
    """Return the bar keys stored under multiple run dates, flagging those with conflicting values."""
    key_stats_df = silver_df.groupBy(*BAR_KEY).agg(
        count("*").alias("copies"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        min_by("close", "run_date").alias("first_close"),
        max_by("close", "run_date").alias("last_close"),
        greatest(*map(_has_multiple_values, BAR_VALUES)).alias("conflicting"),
    )
    return key_stats_df.filter(col("copies") > 1)


def correction_latency(silver_df: DataFrame) -> DataFrame:
    """Count bars by the delay in days to their first version (``arrived``) and last correction (``settled``).

    A correction is a version whose prices or volume differ from the previous one; an uncorrected bar settles on
    arrival. History backfilled by the first run counts as on time, but its corrections count with their full delay.
    The share columns are cumulative and show how long a lookback window a run needs to capture nearly all changes.
    """
    values = struct(*BAR_VALUES)
    is_changed = (
        ~lag(values)
        .over(Window.partitionBy(*BAR_KEY).orderBy("run_date"))
        .eqNullSafe(values)
    )
    after_first_run = col("run_date") > silver_df.select(F.min("run_date")).scalar()
    delay = greatest(when(after_first_run, datediff("run_date", "date")), lit(0))
    events = {"arrived": F.min("delay"), "settled": F.max("delay")}
    delays_df = (
        silver_df.withColumn("delay", delay)
        .withColumn("changes", is_changed)
        .filter("changes")
        .groupBy(*BAR_KEY)
        .agg(*(days.alias(event) for event, days in events.items()))
        .unpivot([], list(events), "event", "delay_days")
    )
    counts_df = delays_df.groupBy("delay_days").agg(
        *(count_if(col("event") == event).alias(event) for event in events)
    )
    # Unpartitioned windows are safe here because there is only one row per distinct delay.
    running_window = Window.orderBy("delay_days")
    total_window = Window.partitionBy()
    shares = {
        f"{event}_share": F.sum(event).over(running_window)
        / F.sum(event).over(total_window)
        for event in events
    }
    return counts_df.withColumns(shares)


def frozen_quotes(bars_df: DataFrame, min_bars: int = MIN_STALE_BARS) -> DataFrame:
    """Find streaks of at least ``min_bars`` bars in which a ticker's close is unchanged.

    If ``traded_bars`` is zero, the fund is inactive. Otherwise, the feed is likely repeating a stale price.
    """
    return aggregate_streaks(
        bars_df, "close", traded_bars=count_if(col("volume") > 0)
    ).filter(col("bars") >= min_bars)


def consistency_issues(
    silver_df: DataFrame, funds_df: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Report issues that cleaning does not reject, such as a high below the low, with one row per record and issue."""
    open_price, high, low = (nan_to_null(col(name)) for name in ("open", "high", "low"))
    is_outside_range = (greatest(open_price, "close") > high) | (
        least(open_price, "close") < low
    )
    checks = {
        "missing_price": open_price.isNull() | high.isNull() | low.isNull(),
        "nonpositive_price": least(open_price, high, low) <= 0,
        "high_below_low": high < low,
        "outside_range": (high >= low) & is_outside_range,
        "closed_day": ~calendar.is_open(col("date")),
        "future_date": col("date") > col("run_date"),
        "unknown_ticker": isnull("tracked"),
    }
    joined_df = silver_df.join(
        funds_df.select("ticker", lit(True).alias("tracked")), "ticker", "left"
    )
    issue_col = explode(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return joined_df.select(*BAR_KEY, "run_date", issue_col.alias("issue")).filter(
        isnotnull("issue")
    )


def _reconcile_runs(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Count each run's cleaned Bronze bars and how many of them have matching or different values in Silver."""
    values = struct(*BAR_VALUES)
    joined_df = clean(bronze_df).join(
        silver_df.select(*RUN_KEY, values.alias("stored")), list(RUN_KEY), "left"
    )
    return joined_df.groupBy("run_date").agg(
        count("*").alias("cleaned"),
        count_if(values == col("stored")).alias("same"),
        count_if(values != col("stored")).alias("different"),
    )


def reconcile(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Reconcile cleaned Bronze rows against Silver for each run.

    Only runs present in both layers are compared row by row. The others are only counted.
    """
    union_df = bronze_df.select("run_date", lit(True).alias("landed")).union(
        silver_df.select("run_date", lit(False))
    )
    runs_df = materialize(
        union_df.groupBy("run_date").agg(
            bool_or("landed").alias("landed"), count_if(~col("landed")).alias("stored")
        )
    )
    # Safe to collect because there is at most one run per calendar day.
    in_both = col("run_date").isin(
        [run.run_date for run in runs_df.filter("landed AND stored > 0").collect()]
    )
    unpromoted_df = (
        valid_rows(bronze_df.filter(~in_both))
        .groupBy("run_date")
        .agg(count_distinct(*BAR_KEY).alias("cleaned"))
    )
    counts_df = _reconcile_runs(
        bronze_df.filter(in_both), silver_df.filter(in_both)
    ).unionByName(unpromoted_df, allowMissingColumns=True)
    status = (
        when(col("stored") == 0, "not_promoted")
        .when(~col("landed"), "no_bronze")
        .when(expr("same = stored AND same = cleaned"), "in_step")
        .otherwise("out_of_step")
    )
    return (
        runs_df.join(counts_df, "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            expr("cleaned - same - different").alias("only_bronze"),
            expr("stored - same - different").alias("only_silver"),
            "same",
            "different",
            status.alias("status"),
        )
    )


def restatement_impact(silver_df: DataFrame) -> DataFrame:
    """For each ticker with a restated close or volume, count the dates on which each KPI group changed."""
    # Without hot keys, the aggregation and the subsequent windows share a single shuffle.
    hot_keys = find_hot_keys(silver_df, "ticker")
    row_count = silver_df.count()
    input_df = (
        silver_df
        if hot_keys
        else repartition_by_row_count(silver_df, "ticker", row_count)
    )
    versions_df = input_df.groupBy(*BAR_KEY).agg(
        *(min_by(name, "run_date").alias(name) for name in BAR_VALUES),
        max_by("close", "run_date").alias("new_close"),
        max_by("volume", "run_date").alias("new_volume"),
    )
    if hot_keys:
        versions_df = repartition_by_row_count(versions_df, "ticker", row_count)
    affected_df = (
        versions_df.withColumn(
            "restated", expr("close != new_close OR volume != new_volume")
        )
        .withColumn("affected", bool_or("restated").over(Window.partitionBy("ticker")))
        .filter("affected")
    )
    # The original and restated histories have the same dates, so both sets of KPIs are computed without a join.
    original_kpis_df = with_kpis(affected_df).select(
        *BAR_KEY,
        "high",
        "low",
        "restated",
        col("new_close").alias("close"),
        col("new_volume").alias("volume"),
        *(struct(*kpis).alias(metric) for metric, kpis in _RESTATED_KPIS.items()),
    )
    return (
        with_kpis(original_kpis_df)
        .groupBy("ticker")
        .agg(
            count_if("restated").alias("restated_bars"),
            F.min(when(col("restated"), col("date"))).alias("first_restated"),
            *(
                count_if(col(metric) != struct(*kpis)).alias(metric)
                for metric, kpis in _RESTATED_KPIS.items()
            ),
        )
    )
