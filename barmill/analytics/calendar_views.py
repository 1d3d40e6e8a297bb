"""The history laid against the calendar: gaps, filled days, calendar windows, weeks and months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    shiftleft,
    struct,
    trunc,
    try_sum,
    unix_date,
    when,
)

from barmill.functions.exact_mean import integer_sums, integer_total
from barmill.functions.indicators import change_pct, positive_or_null
from barmill.operators.bars import lag_bars, lead_bars
from barmill.operators.filters import latest_date
from barmill.operators.rolling import rolling_sum_by_days
from barmill.operators.trading_calendar import TradingCalendar
from barmill.schemas import BAR_KEY

MONTH_DAYS = 30
CLOSE_MA_DAYS = (50, 200)


def stale_funds(
    silver: DataFrame, funds: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Live funds without a bar on the latest date, with their last close and the open days missed since."""
    # One number orders rows by date and then by run, which keeps this a hash aggregate.
    recency = shiftleft(unix_date("date").cast("bigint"), 32) + unix_date("run_date")
    last_bars = silver.groupBy("ticker").agg(
        F.max("date").alias("last_date"), max_by("close", recency).alias("last_close")
    )
    today = col("today")
    live = funds.withColumn("today", latest_date(silver)).filter(
        today.between(coalesce("listed_on", today), coalesce("delisted_on", today))
    )
    missed = when(
        isnotnull("last_date"), calendar.count_between(date_add("last_date", 1), today)
    )
    return (
        live.join(last_bars, "ticker", "left")
        .filter(~today.eqNullSafe(col("last_date")))
        .select(
            "ticker",
            "sector",
            "last_date",
            "last_close",
            missed.cast("bigint").alias("open_days_missed"),
        )
    )


def trading_gaps(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """The stretches of open days that lie between two successive bars of a ticker."""
    steps = bars.withColumns(
        {"previous_date": lag_bars("date"), "close_before": lag_bars("close")}
    )
    between = date_add("previous_date", 1), date_sub("date", 1)
    gaps = steps.filter(calendar.count_between(*between) > 0).withColumn(
        "missed", calendar.days_between(*between)
    )
    return gaps.select(
        "ticker",
        array_min("missed").alias("gap_start"),
        array_max("missed").alias("gap_end"),
        array_size("missed").cast("bigint").alias("open_days"),
        "close_before",
        col("close").alias("close_after"),
    )


def forward_fill_bars(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """A row for every open day within a ticker's history; a missing day has the last close and no volume."""
    spans = bars.withColumn(
        "last_day", coalesce(date_sub(lead_bars("date"), 1), "date")
    )
    days = spans.withColumnRenamed("date", "source_date").withColumn(
        "date", explode(calendar.days_between(col("source_date"), col("last_day")))
    )
    filled = col("source_date") < col("date")
    volume = when(filled, 0).otherwise(col("volume"))
    return days.select(
        *BAR_KEY, "source_date", "close", volume.alias("volume"), filled.alias("filled")
    )


def calendar_kpis(bars: DataFrame) -> DataFrame:
    """The monthly return and the rolling means over calendar days, which gaps in the bars don't stretch."""
    # Whole units are summed as integers and apart from the fractions, so that one absurd close
    # doesn't cost the running sums the digits of all later means.
    close = col("close")
    units = close.try_cast("bigint")
    rests = {
        "fraction": coalesce(close - units, lit(0.0)),
        "oversize": when(units.isNull(), close).otherwise(0.0),
    }
    closes = {
        f"close_{days}d": integer_sums(
            coalesce(units, lit(0)), rolling_sum_by_days(days, "day"), **rests
        )
        for days in CLOSE_MA_DAYS
    }
    month_ago = (
        Window.partitionBy("ticker")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -MONTH_DAYS)
    )
    summed = bars.withColumn("day", unix_date("date")).withColumns(
        {
            **closes,
            "volumes": integer_sums(
                col("volume"), rolling_sum_by_days(MONTH_DAYS, "day")
            ),
            "month_base": last(close).over(month_ago),
        }
    )
    mean_closes = (
        (
            (integer_total(sums) + col(sums).fraction + col(sums).oversize)
            / col(sums)["count"]
        ).alias(f"mean_{sums}")
        for sums in closes
    )
    return summed.select(
        *BAR_KEY,
        change_pct(close, col("month_base")).alias("return_30d_pct"),
        *mean_closes,
        (integer_total("volumes") / col("volumes.count")).alias("mean_volume_30d"),
        col("volumes.count").alias("bars_30d"),
    )


def period_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Bars of longer periods with their returns. Opens, highs and lows that aren't above zero are ignored."""
    starts = [
        struct(lit(kind).alias("period"), trunc("date", kind).alias("period_start"))
        for kind in periods
    ]
    opening, high, low = (
        positive_or_null(col(name)) for name in ("open", "high", "low")
    )
    rolled = (
        bars.select("*", inline(array(*starts)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            min_by(opening, when(opening.isNotNull(), col("date"))).alias("open"),
            F.max(high).alias("high"),
            F.min(low).alias("low"),
            max_by("close", "date").alias("close"),
            try_sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
    )
    previous = lag("close").over(
        Window.partitionBy("ticker", "period").orderBy("period_start")
    )
    return rolled.withColumn("return_pct", change_pct(col("close"), previous))
