"""Streaming jobs that update Silver, Gold and the price board.

Arbitrarily late data is accepted, so there is no watermark to expire state. The target tables hold the
state instead. Every merge keeps the greatest row per key under a fixed ordering, so the result is
independent of arrival order and replays are idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    desc,
    get,
    inline,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from barmill.operators.cleaning import FETCH_ORDER, valid_rows
from barmill.operators.incremental import recompute_affected_bars
from barmill.operators.keyed import greatest_per_key
from barmill.operators.kpis import rounded_change_pct
from barmill.schemas import BAR_KEY, BAR_VALUES
from barmill.session import materialize
from barmill.sources.parquet_table import Batch, ParquetTable
from barmill.streaming.batches import start_merge_stream

_QUOTE_ORDER = ("run_date", "ingest_ts", "close", "volume")


def _latest_rows_per_bar(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, BAR_KEY, ("run_date", *FETCH_ORDER))


def start_silver_stream(
    raw: DataFrame, silver: ParquetTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Clean a stream of raw rows and upsert the latest valid row per bar into ``silver``."""

    def merge_batch(batch: DataFrame, _: Batch) -> None:
        silver.merge(
            materialize(_latest_rows_per_bar(batch)),
            lambda existing, incoming: _latest_rows_per_bar(
                existing.unionByName(incoming)
            ),
        )

    return start_merge_stream(valid_rows(raw), merge_batch, checkpoint, every)


def start_gold_stream(
    cleaned: DataFrame, gold: ParquetTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of Silver rows into Gold, recomputing the subsequent KPIs affected by late or corrected bars.

    The table stores ``run_date`` alongside the Gold columns to distinguish corrections from stale rows.
    """
    columns = (*BAR_KEY, *BAR_VALUES, "run_date")

    def merge_batch(batch: DataFrame, _: Batch) -> None:
        gold.recover()
        read_snapshot = gold.snapshot()

        def read_history(start: date | None = None) -> DataFrame:
            return (
                read_snapshot(start)
                .select(*columns)
                .unionByName(batch.select(*columns))
            )

        gold.upsert(
            materialize(
                recompute_affected_bars(read_history(), batch, read_from=read_history)
            )
        )

    return start_merge_stream(cleaned, merge_batch, checkpoint, every)


def _build_price_board_rows(quotes: DataFrame) -> DataFrame:
    """Build one row per ticker from its two latest bars, retaining both in ``quotes`` for later merges."""
    newest_first = Window.partitionBy("ticker").orderBy(desc("date"))
    latest_two = (
        greatest_per_key(quotes.select(*BAR_KEY, *_QUOTE_ORDER), BAR_KEY, _QUOTE_ORDER)
        .withColumn("age", row_number().over(newest_first))
        .filter("age <= 2")
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("date", *_QUOTE_ORDER)), asc=False).alias(
                "quotes"
            )
        )
    )
    latest = get("quotes", 0)
    previous = get("quotes", 1)
    return latest_two.withColumns(
        {
            "date": latest.date,
            "latest_close": latest.close,
            "volume": latest.volume,
            "day_change_pct": rounded_change_pct(latest.close, previous.close),
        }
    )


def start_price_board_stream(
    raw: DataFrame, board: ParquetTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's latest price and daily change from a stream of raw rows, ignoring future-dated bars."""

    def merge_quotes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _build_price_board_rows(
            existing.unionByName(incoming).select("ticker", inline("quotes"))
        )

    def merge_batch(batch: DataFrame, _: Batch) -> None:
        board.merge(materialize(_build_price_board_rows(batch)), merge_quotes)

    return start_merge_stream(
        valid_rows(raw).filter("date <= run_date"), merge_batch, checkpoint, every
    )
