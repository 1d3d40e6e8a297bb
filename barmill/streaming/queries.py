"""Query wrappers for the streaming jobs. Each replays a dataset table in micro-batches and returns the job's output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barmill import schemas
from barmill.dataset import Dataset
from barmill.session import scratch_folder
from barmill.streaming.live import LiveTables
from barmill.streaming.replay import replay


def _replay_into_live_tables(
    rows: DataFrame, job: Callable[[LiveTables, DataFrame], StreamingQuery]
) -> LiveTables:
    """Replay ``rows`` through the ``job`` method of a new ``LiveTables`` instance and return that instance."""
    live = LiveTables(rows.sparkSession, scratch_folder(rows.sparkSession, "live"))
    replay(rows, partial(job, live))
    return live


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned row per bar, upserted as raw rows arrive.

    The valid row from the latest run and fetch is kept, regardless of arrival order. Invalid rows are dropped and
    never overwrite a valid one.
    """
    return _replay_into_live_tables(
        Dataset(spark, data_dir).bronze, LiveTables.feed_silver
    ).silver.read()


def stream_gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table, updated incrementally as cleaned bars arrive.

    A late or corrected bar also triggers recomputation of subsequent bars' KPIs, so the table matches a full rebuild
    after every micro-batch.
    """
    live = _replay_into_live_tables(
        Dataset(spark, data_dir).silver, LiveTables.feed_gold
    )
    return live.gold.read().select(*schemas.GOLD.columns)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live price board with each ticker's latest price and daily change.

    The board stores a ticker's two latest bars, so a correction to either updates the change. Unlike the
    dashboard, it includes tickers whose latest bar is stale.
    """
    return (
        _replay_into_live_tables(Dataset(spark, data_dir).bronze, LiveTables.feed_board)
        .board.read()
        .drop("quotes")
    )


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of volume alerts, each raised once by the first run that detected the spike.

    Each bar is evaluated against the volumes known as of its run. Later runs never retract or duplicate an
    alert, so the log is a record of what users were told.
    """
    return _replay_into_live_tables(
        Dataset(spark, data_dir).silver, LiveTables.feed_alerts
    ).read_alerts()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of rows, rejected rows, late bars and distinct tickers in the raw feed.

    Each row is a one-hour tumbling window on fetch time, which surfaces data quality issues before the daily run.
    Late-arriving rows are counted in the hour they were fetched.
    """
    return _replay_into_live_tables(
        Dataset(spark, data_dir).bronze, LiveTables.feed_hours
    ).hours.read()


def stream_failure_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's failed provider calls, sessionized into incidents.

    Failures at most ten minutes apart form one incident, so an outage produces one row. ``retries_exhausted`` flags
    incidents in which the third attempt also failed.
    """
    return _replay_into_live_tables(
        Dataset(spark, data_dir).responses, LiveTables.feed_incidents
    ).incidents.read()
