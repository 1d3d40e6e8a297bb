"""The streaming target tables, with their jobs and checkpoints, under one root directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barmill import schemas
from barmill.sources.parquet_table import ParquetTable, by_month, by_ticker_hash
from barmill.streaming import alerts, layers, monitors


class LiveTables:
    """Streaming target tables. Each ``feed_`` method starts the job that updates one table from the given stream.

    A job stops after processing all available data, unless ``every`` sets a trigger interval.
    A micro-batch rewrites only the affected partitions. Increasing ``ticker_buckets`` makes partitions smaller, but the
    bucket count can't change once a table is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        every: str | None = None,
        ticker_buckets: int = 1,
    ):
        self._root = root
        self._every = every
        by_ticker = by_ticker_hash(ticker_buckets)
        by_window_month = by_month("window_start")
        by_date = by_month(ticker_buckets=ticker_buckets)
        self.silver = ParquetTable(
            spark, f"{root}/silver", schemas.CURRENT_SILVER, by_date
        )
        self.gold = ParquetTable(spark, f"{root}/gold", schemas.LIVE_GOLD, by_date)
        self.board = ParquetTable(
            spark, f"{root}/board", schemas.PRICE_BOARD, by_ticker
        )
        self.incidents = ParquetTable(
            spark, f"{root}/incidents", schemas.INCIDENTS, by_ticker
        )
        self.hours = ParquetTable(
            spark, f"{root}/hours", schemas.FEED_HOURS, by_window_month
        )
        self._tallies = ParquetTable(
            spark, f"{root}/tallies", schemas.FEED_TICKER_COUNTS, by_window_month
        )
        self._alerts = ParquetTable(
            spark, f"{root}/alerts", schemas.SPIKE_ALERTS, by_date
        )
        self._volumes = ParquetTable(
            spark, f"{root}/volumes", schemas.KNOWN_VOLUMES, by_date
        )

    def feed_silver(self, raw: DataFrame) -> StreamingQuery:
        """Upsert cleaned raw rows into ``silver``."""
        return layers.start_silver_stream(
            raw, self.silver, self._checkpoint("silver"), self._every
        )

    def feed_gold(self, cleaned: DataFrame) -> StreamingQuery:
        """Merge Silver rows into ``gold`` and recompute the affected KPIs."""
        return layers.start_gold_stream(
            cleaned, self.gold, self._checkpoint("gold"), self._every
        )

    def feed_board(self, raw: DataFrame) -> StreamingQuery:
        """Update ``board`` with each ticker's latest price from raw rows."""
        return layers.start_price_board_stream(
            raw, self.board, self._checkpoint("board"), self._every
        )

    def feed_hours(self, raw: DataFrame) -> StreamingQuery:
        """Aggregate raw row counts by fetch hour into ``hours``."""
        return monitors.monitor_hourly_feed(
            raw, self.hours, self._tallies, self._checkpoint("hours"), self._every
        )

    def feed_incidents(self, responses: DataFrame) -> StreamingQuery:
        """Group failed provider calls into ``incidents``."""
        return monitors.watch_incidents(
            responses, self.incidents, self._checkpoint("incidents"), self._every
        )

    def feed_alerts(self, cleaned: DataFrame) -> StreamingQuery:
        """Detect volume spikes in Silver rows and append them to the alert log."""
        return alerts.raise_spike_alerts(
            cleaned,
            self._alerts,
            self._volumes,
            self._checkpoint("alerts"),
            self._every,
        )

    def read_alerts(self) -> DataFrame:
        """Read the volume alert log."""
        return self._alerts.read()

    def _checkpoint(self, table: str) -> str:
        return f"{self._root}/checkpoints/{table}"
