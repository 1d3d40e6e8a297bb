"""Point-in-time month-end snapshots that exclude data stored after each month end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    last_day,
    least,
    max_by,
    month,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    year,
)

from barmill.functions.exact_mean import to_millionths, price_mean, price_sums
from barmill.functions.indicators import trend_signal
from barmill.operators.bars import (
    current_bars,
    expanding_ticker_window,
    lead_bars,
    full_ticker_window,
)
from barmill.operators.kpis import FAST_BARS, MONTH_BARS, SLOW_BARS, rounded_change_pct
from barmill.schemas import BAR_KEY

# A bar is replicated to each month whose lookback window includes it, and a month has about 20 trading days.
_MONTHS_PER_BAR = SLOW_BARS // 20


def _month_number(date: Column | str) -> Column:
    return year(date) * 12 + month(date)


def _closes_as_of_month_end(silver: DataFrame) -> DataFrame:
    """Return each bar's close as of every month end at which the bar can be among its ticker's last 200."""
    with_effective_month = silver.withColumn(
        "month", _month_number(greatest("date", "run_date"))
    )
    versions = (
        current_bars(with_effective_month, per="month", fan_out=_MONTHS_PER_BAR)
        .groupBy(*BAR_KEY)
        .agg(sort_array(collect_list(struct("month", "close"))).alias("versions"))
    )
    # A bar is outside every lookback window from the month in which the next 200 bars are all available.
    # This bounds the fan-out to about ten rows per bar, regardless of history length.
    all_known_month = F.max(col("versions")[0].month).over(expanding_ticker_window())
    last_month = least(
        lead_bars("all_known", SLOW_BARS) - 1,
        _month_number(F.max("date").over(full_ticker_window())),
    )
    bounded = versions.withColumn("all_known", all_known_month).withColumn(
        "last_month", last_month
    )
    exploded = bounded.select("*", posexplode("versions").alias("number", "version"))
    valid_to = least("last_month", get("versions", col("number") + 1).month - 1)
    valid_months = when(
        col("version.month") <= valid_to, sequence("version.month", valid_to)
    )
    return exploded.select(
        *BAR_KEY, "version.close", explode(valid_months).alias("month")
    )


def month_end_snapshots(silver: DataFrame) -> DataFrame:
    """Return each ticker's last bar of every month with its KPIs, using only rows stored by that month end."""
    close, bars_ago = col("close"), col("back")

    def trailing_sums(num_bars: int) -> Column:
        return price_sums(
            close,
            col("millionths"),
            lambda part: F.sum(when(bars_ago < num_bars, part)),
        )

    recency_window = Window.partitionBy("ticker", "month").orderBy(desc("date"))
    snapshots = (
        _closes_as_of_month_end(silver)
        .withColumn("back", row_number().over(recency_window) - 1)
        .withColumn("millionths", to_millionths(close))
        .groupBy("ticker", "month")
        .agg(
            F.max("date").alias("date"),
            max_by(close, "date").alias("close"),
            F.max(when(bars_ago == MONTH_BARS, close)).alias("month_base"),
            trailing_sums(FAST_BARS).alias("fast"),
            trailing_sums(SLOW_BARS).alias("slow"),
        )
        .filter(_month_number("date") == col("month"))
    )
    return snapshots.select(
        last_day("date").alias("month_end"),
        *BAR_KEY,
        close,
        rounded_change_pct(close, col("month_base")).alias("monthly_return_pct"),
        price_mean("fast").alias("ma_50"),
        price_mean("slow").alias("ma_200"),
    ).withColumn("ma_signal", trend_signal(col("ma_50"), col("ma_200")))
