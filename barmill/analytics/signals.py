"""Analysis of Gold's trend signals and volume spikes over each ticker's history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, max_by, min_by, product, when

from barmill.functions.indicators import BULLISH, NEUTRAL, change_pct, volume_ratio
from barmill.operators.bars import lag_bars, lead_bars, aggregate_streaks
from barmill.schemas import BAR_KEY

FORWARD_BARS = (1, 5, 30)


def crossovers(gold: DataFrame) -> DataFrame:
    """Return the bars where the signal turns bullish ('golden') or bearish ('death'), skipping neutral bars."""
    non_neutral = gold.filter(col("ma_signal") != NEUTRAL).withColumn(
        "previous", lag_bars("ma_signal")
    )
    kind = when(col("ma_signal") == BULLISH, "golden").otherwise("death")
    return non_neutral.filter("previous != ma_signal").select(
        *BAR_KEY, kind.alias("kind"), "close", "ma_50", "ma_200"
    )


def signal_runs(gold: DataFrame) -> DataFrame:
    """Return each ticker's streaks of the same signal, with their length and price change."""
    return aggregate_streaks(
        gold,
        "ma_signal",
        return_pct=change_pct(max_by("close", "date"), min_by("close", "date")),
    )


def strategy_returns(gold: DataFrame) -> DataFrame:
    """Compare each ticker's growth from holding only when the previous bar was bullish against buy-and-hold."""
    close, is_held = col("close"), col("held")
    flagged = gold.withColumn("bullish", col("ma_signal") == BULLISH)
    positions = flagged.withColumns(
        {
            "held": lag_bars("bullish").eqNullSafe(True),
            "held_before": lag_bars("bullish", 2).eqNullSafe(True),
            "growth": close / lag_bars(close),
        }
    )
    return positions.groupBy("ticker").agg(
        count("*").alias("bars"),
        count_if(is_held).alias("bars_held"),
        count_if(is_held & ~col("held_before")).alias("entries"),
        product(when(is_held, col("growth")).otherwise(1.0)).alias("strategy_growth"),
        (max_by(close, "date") / min_by(close, "date")).alias("hold_growth"),
    )


def spike_forward_returns(gold: DataFrame) -> DataFrame:
    """Compute the 1-, 5- and 30-bar forward returns for every volume spike."""
    forward_returns = {
        f"after_{n}_pct": change_pct(lead_bars("close", n), col("close"))
        for n in FORWARD_BARS
    }
    ratio = volume_ratio(col("volume"), col("avg_volume_30d")).alias("volume_ratio")
    return (
        gold.withColumns(forward_returns)
        .filter("volume_spike")
        .select(*BAR_KEY, ratio, *forward_returns)
    )
