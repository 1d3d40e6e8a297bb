"""Streaming jobs that monitor the feed: hourly raw row counts, and incidents of failed provider calls.

Both increment stored counts, which isn't idempotent, so their merges pass a batch ID to skip replayed micro-batches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.clock import (
    HOUR,
    MINUTE,
    from_micros,
    floor_to_interval,
    to_micros,
)
from barmill.functions.parsing import parse_fetch_time
from barmill.operators.cleaning import is_valid, cast_to_silver_types
from barmill.session import materialize
from barmill.sources.parquet_table import Batch, ParquetTable
from barmill.streaming.batches import start_merge_stream

INCIDENT_GAP = 10 * MINUTE
MAX_ATTEMPTS = 3

# Rejected rows are counted under an empty sentinel ticker, which no valid row has.
_NO_TICKER = ""
_COUNT_COLUMNS = ("rows_in", "rejected", "late_bars")


def _sum_counts(rows: DataFrame, *keys: str, **extra_aggs) -> DataFrame:
    sums = {name: F.sum(name) for name in _COUNT_COLUMNS}
    return rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in (sums | extra_aggs).items())
    )


def _count_increments(raw: DataFrame) -> DataFrame:
    """Map each raw row to count increments for its fetch hour and ticker. The hour is null without a fetch time."""
    valid = col("valid")
    parsed = cast_to_silver_types(raw).withColumns(
        {"valid": is_valid(), "micros": to_micros(parse_fetch_time(col("ingest_ts")))}
    )
    return parsed.select(
        from_micros(floor_to_interval(col("micros"), HOUR)).alias("window_start"),
        when(valid, col("ticker")).otherwise(_NO_TICKER).alias("ticker"),
        lit(1).alias("rows_in"),
        (~valid).cast("int").alias("rejected"),
        (valid & (col("date") < col("run_date"))).cast("int").alias("late_bars"),
    )


def monitor_hourly_feed(
    raw: DataFrame,
    hourly_counts: ParquetTable,
    ticker_counts: ParquetTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of rows, rejected rows, late bars and distinct tickers per fetch hour.

    ``ticker_counts`` stores the counts per hour and ticker, so that the distinct ticker count stays exact.
    """
    keys = ticker_counts.spec.keys

    def merge_batch(batch: DataFrame, batch_id: Batch) -> None:
        batch_counts = materialize(_sum_counts(batch, *keys)).filter(
            isnotnull("window_start")
        )
        ticker_counts.merge(
            batch_counts,
            lambda existing, incoming: _sum_counts(
                existing.unionByName(incoming), *keys
            ),
            batch_id,
        )
        num_tickers = count_if(col("ticker") != _NO_TICKER)
        hourly_counts.replace_folders(
            _sum_counts(
                ticker_counts.read_near(batch_counts),
                "window_start",
                tickers=num_tickers,
            )
        )

    return start_merge_stream(_count_increments(raw), merge_batch, checkpoint, every)


def _merge_spans(spans: DataFrame, group_key) -> DataFrame:
    return (
        spans.groupBy("ticker", group_key.alias("part"))
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
            bool_or("retries_exhausted").alias("retries_exhausted"),
        )
        .drop("part")
    )


def sessionize_failures(spans: DataFrame) -> DataFrame:
    """Merge each ticker's failure intervals that overlap or are at most ten minutes apart."""
    ticker_window = Window.partitionBy("ticker").orderBy("first_failure")
    max_prior_end = F.max("last_failure").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        to_micros(col("first_failure")) - to_micros(max_prior_end) > INCIDENT_GAP,
    )
    return _merge_spans(
        flagged.withColumn("incident", count_if("opens").over(ticker_window)),
        col("incident"),
    )


def watch_incidents(
    responses: DataFrame,
    incidents: ParquetTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each ticker's failed calls into incidents, including open ones. A late call can merge two incidents."""
    failures = responses.filter(isnotnull("error")).select(
        "ticker",
        col("fetched_at").alias("first_failure"),
        col("fetched_at").alias("last_failure"),
        lit(1).alias("failures"),
        (col("attempt") >= MAX_ATTEMPTS).alias("retries_exhausted"),
    )

    def merge_batch(batch: DataFrame, batch_id: Batch) -> None:
        # Failures in one ten-minute bucket always share an incident. Pre-aggregating them limits a
        # continuously failing ticker to six rows per hour in its window partition.
        pre_aggregated = _merge_spans(
            batch, floor_to_interval(to_micros(col("first_failure")), INCIDENT_GAP)
        )
        incidents.merge(
            pre_aggregated,
            lambda existing, incoming: sessionize_failures(
                existing.unionByName(incoming)
            ),
            batch_id,
        )

    return start_merge_stream(failures, merge_batch, checkpoint, every)
