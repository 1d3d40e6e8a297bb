"""Infer a fund's sector from its returns.

A fund's residual (market-adjusted) returns are compared with each sector's aggregated residuals, and
the most similar sector is predicted. The fund's own contribution is first subtracted from its sector's
sums, so every prediction is a leave-one-out test. The sums are integers, which makes that subtraction exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from barmill.functions.indicators import clip
from barmill.models.evaluated import EvaluationResult, report
from barmill.operators.bars import bar_returns
from barmill.operators.skew import broadcast_if_small
from barmill.session import materialize

MIN_RETURNS = 60

# Returns are normalized by the fund's typical absolute return, clipped to +/-4 and stored in thousandths.
_FIXED_POINT_SCALE = 1000
_MOVE_LIMIT = 4.0


def _round_to_bigint(value: Column) -> Column:
    return coalesce(rint(value), lit(0.0)).cast("bigint")


def _residual_returns(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the scaled, market-adjusted return per eligible fund and date, as the integer column ``own``."""
    window = Window.partitionBy("ticker")
    abs_return = F.abs("bar_return")
    typical_abs_return = exp(avg(log(when(abs_return > 0, abs_return))).over(window))
    returns_df = (
        bar_returns(bars)
        .join(funds.select("ticker", "sector"), "ticker")
        .withColumns(
            {"returns": count("*").over(window), "typical": typical_abs_return}
        )
        .filter(col("returns") >= MIN_RETURNS)
        .withColumn(
            "move",
            _round_to_bigint(
                clip(col("bar_return") / col("typical"), _MOVE_LIMIT)
                * _FIXED_POINT_SCALE
            ),
        )
    )
    market_df = broadcast_if_small(
        returns_df.groupBy("date").agg(_round_to_bigint(avg("move")).alias("market"))
    )
    fund, market = col("move"), col("market")
    beta = coalesce(
        try_divide(
            F.sum(fund * market).over(window), F.sum(market * market).over(window)
        ),
        lit(0.0),
    )
    return returns_df.join(market_df, "date").select(
        "ticker", "sector", "date", _round_to_bigint(fund - beta * market).alias("own")
    )


def _matches(residuals_df: DataFrame) -> DataFrame:
    """Return the most similar sector and a confidence for each fund that shares a date with another labelled fund."""
    by_sector_date = residuals_df.filter(isnotnull("sector")).groupBy(
        col("sector").alias("candidate"), "date"
    )
    totals_df = broadcast_if_small(
        by_sector_date.agg(F.sum("own").alias("total"), count("*").alias("members"))
    )
    residual = col("own")
    is_member = col("sector").eqNullSafe(col("candidate")).cast("int")
    peer_count = col("members") - is_member
    peer_mean = rint((col("total") - is_member * residual) / peer_count)
    similarity = try_divide(
        F.sum(residual * peer_mean),
        sqrt(F.sum(residual * residual) * F.sum(peer_mean * peer_mean)),
    )
    # Scale by the square root of the number of days, since chance correlation shrinks at that rate.
    evidence_df = (
        residuals_df.join(totals_df, "date")
        .filter(peer_count > 0)
        .groupBy("ticker", "candidate")
        .agg((similarity * sqrt(count("*"))).alias("evidence"))
        .filter(isnotnull("evidence"))
    )
    softmax_weight = exp("evidence")
    return evidence_df.groupBy("ticker").agg(
        F.max(struct("evidence", "candidate")).candidate.alias("match"),
        F.round(F.max(softmax_weight) / F.sum(softmax_weight), 6).alias("confidence"),
    )


def _largest_other_sector(eligible_df: DataFrame) -> Column:
    """Return the fallback for an unmatched fund: the sector with the most funds, not counting the fund itself."""
    counts_df = eligible_df.filter(isnotnull("sector")).groupBy("sector").count()
    candidates = [lit(None).cast("struct<others: bigint, sector: string>")] * 2
    for sector, fund_count in counts_df.orderBy(desc("count"), desc("sector")).take(2):
        peer_count = fund_count - col("sector").eqNullSafe(sector).cast("bigint")
        candidates.append(
            when(
                peer_count > 0,
                struct(peer_count.alias("others"), lit(sector).alias("sector")),
            )
        )
    return greatest(*candidates).sector


def infer_sectors(bars: DataFrame, funds: DataFrame) -> EvaluationResult:
    """Predict a sector for each fund with over 60 bars. The score is the accuracy on labelled funds."""
    residuals_df = materialize(_residual_returns(bars, funds))
    eligible_df = residuals_df.select("ticker", "sector").distinct()
    predictions_df = materialize(
        eligible_df.join(_matches(residuals_df), "ticker", "left").select(
            "ticker",
            "sector",
            coalesce("match", _largest_other_sector(eligible_df)).alias(
                "predicted_sector"
            ),
            coalesce("confidence", lit(0.0)).alias("confidence"),
        )
    )
    accuracy = avg((col("sector") == col("predicted_sector")).cast("double")).alias(
        "accuracy"
    )
    return report(
        "sector inference",
        predictions_df,
        predictions_df.agg(accuracy).first().asDict(),
    )
