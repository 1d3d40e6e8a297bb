"""Remediation reports for the history: runs to repeat, dates to refetch and misspelled tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    trim,
    upper,
    when,
)

from barmill.operators.bars import ticker_window
from barmill.quality.raw_rows import ARRIVAL_STATUSES
from barmill.schemas import BAR_KEY

# A run that delivers less than this share of the expected bars should be rerun.
THIN_RUN_THRESHOLD = 0.8


def run_completeness(
    audit: DataFrame, threshold: float = THIN_RUN_THRESHOLD
) -> DataFrame:
    """Count an arrival audit's bars by status per trading day, and classify each run as 'lost', 'thin' or 'full'."""
    daily_counts = audit.groupBy("date").agg(
        count("*").alias("expected"),
        *(
            count_if(col("status") == status).alias(status)
            for status in ARRIVAL_STATUSES
        )
    )
    landed_share = col("landed") / col("expected")
    run_status = (
        when(landed_share == 0, "lost")
        .when(landed_share < threshold, "thin")
        .otherwise("full")
    )
    return daily_counts.withColumns(
        {"landed_share": landed_share, "verdict": run_status}
    )


def refetch_plan(audit: DataFrame) -> DataFrame:
    """List the requests that fill an arrival audit's gaps, one per ticker and contiguous range of trading days."""
    # Gaps and islands: days in the same gap share the same running count of valid days.
    with_gap_ids = audit.withColumn(
        "hole", count("first_valid_run").over(ticker_window())
    )
    return (
        with_gap_ids.filter(isnull("first_valid_run"))
        .groupBy("ticker", "hole")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("open_days"),
            count_if(col("status") == "rejected").alias("rejected_days"),
        )
        .drop("hole")
    )


def unknown_ticker_matches(silver: DataFrame, funds: DataFrame) -> DataFrame:
    """Match each unknown Silver ticker to a unique ``fund``, if any, ignoring case and surrounding spaces.

    ``recoverable_bars`` counts the ticker's bars on dates for which the matched fund has none.
    """
    normalized_ticker = upper(trim("ticker")).alias("spelling")
    fund_lookup = funds.groupBy(normalized_ticker).agg(
        when(count("*") == 1, F.min("ticker")).alias("fund")
    )
    bar_keys = silver.select(*BAR_KEY).distinct()
    existing_bars = bar_keys.select(
        col("ticker").alias("fund"), "date", lit(True).alias("held")
    )
    return (
        bar_keys.join(funds, "ticker", "left_anti")
        .select("*", normalized_ticker)
        .join(fund_lookup, "spelling", "left")
        .join(existing_bars, ["fund", "date"], "left")
        .groupBy("ticker", "fund")
        .agg(
            count("*").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_if(isnotnull("fund") & isnull("held")).alias("recoverable_bars"),
        )
    )
