"""Daily and monthly cross-sectional statistics over all tickers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    row_number,
    when,
)

from barmill.functions.indicators import BEARISH, BULLISH, change_pct
from barmill.operators.bars import lag_bars, lead_bars, month_end_bars
from barmill.operators.ordering import median_from_positions, with_position

DECILES = 10


def breadth(gold: DataFrame) -> DataFrame:
    """Count advancers, decliners, trend signals and volume spikes per date, and add the advance-decline line."""
    close = col("close")
    previous_close = col("previous")
    signal = col("ma_signal")
    daily_counts = (
        gold.withColumn("previous", lag_bars(close))
        .groupBy("date")
        .agg(
            count("*").alias("tickers"),
            count_if(close > previous_close).alias("advancers"),
            count_if(close < previous_close).alias("decliners"),
            count_if(close > col("ma_200")).alias("above_ma_200"),
            count_if(signal == BULLISH).alias("bullish"),
            count_if(signal == BEARISH).alias("bearish"),
            count_if("volume_spike").alias("spikes"),
        )
    )
    # An unpartitioned window is safe here: the input has only one row per date.
    advance_decline_line = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("date")
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def top_movers(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local top N per date and side."""
    daily_return = col("daily_return_pct")
    movers = gold.filter(daily_return != 0).withColumn(
        "side", when(daily_return > 0, "gainer").otherwise("loser")
    )
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    ranked = movers.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= top_n
    )
    return ranked.select(
        "date", "side", "position", "ticker", "close", "daily_return_pct"
    )


def momentum_deciles(gold: DataFrame) -> DataFrame:
    """Group each month's tickers into deciles by 30-bar return, with each decile's median next-month return."""
    has_next_month = lead_bars("month") == add_months("month", 1)
    month_ends = month_end_bars(gold).select(
        "month",
        "ticker",
        "monthly_return_pct",
        when(has_next_month, change_pct(lead_bars("close"), col("close"))).alias(
            "next_pct"
        ),
    )
    ranked = with_position(
        month_ends.filter(isnotnull("monthly_return_pct")),
        ["monthly_return_pct", "ticker"],
        within=["month"],
    )
    deciles = ranked.select(
        *month_ends.columns,
        expr(f"CAST({DECILES} * (position - 1) div group_size + 1 AS INT)").alias(
            "decile"
        ),
        isnotnull("next_pct").alias("is_followed"),
    )
    ranked_by_next_return = with_position(
        deciles, ["next_pct", "ticker"], within=["month", "decile", "is_followed"]
    )
    return ranked_by_next_return.groupBy("month", "decile").agg(
        count("*").alias("tickers"),
        F.min("monthly_return_pct").alias("lowest_pct"),
        F.max("monthly_return_pct").alias("highest_pct"),
        count("next_pct").alias("followed"),
        median_from_positions("next_pct").alias("median_next_pct"),
    )
