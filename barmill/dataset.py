"""Access to a directory of input tables (one ``NAME.parquet`` each) and commonly used derived views."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmill import schemas
from barmill.operators.bars import current_bars
from barmill.operators.filters import latest_date
from barmill.operators.kpis import gold_rows
from barmill.operators.sliding import SLIDING_FAN_OUT
from barmill.operators.trading_calendar import TradingCalendar


def get_run_date_range(df: DataFrame) -> tuple[date, date]:
    """Return the minimum and maximum ``run_date``. Both default to today if ``df`` is empty."""
    min_date, max_date = df.agg(F.min("run_date"), F.max("run_date")).first()
    return min_date or date.today(), max_date or date.today()


class Dataset:
    """Input tables under ``folder``, each loaded lazily with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")

    @cached_property
    def responses(self) -> DataFrame:
        """Price provider responses, one row per call."""
        return self._read("provider_responses", schemas.RESPONSES)

    @cached_property
    def bronze(self) -> DataFrame:
        """Raw ingested rows. All columns except ``run_date`` are strings."""
        return self._read("bronze_bars", schemas.BRONZE)

    @cached_property
    def silver(self) -> DataFrame:
        """Cleaned rows, unique by run date, ticker and date."""
        return self._read("silver_bars", schemas.SILVER)

    @cached_property
    def funds(self) -> DataFrame:
        """The universe of tracked funds, unique by ticker."""
        return self._read("funds", schemas.FUNDS)

    @cached_property
    def actions(self) -> DataFrame:
        """Corporate actions (dividends and splits) reported by the provider."""
        return self._read("fund_actions", schemas.FUND_ACTIONS)

    @cached_property
    def manual_entries(self) -> DataFrame:
        """Manually entered rows for the serving table."""
        return self._read("manual_entries", schemas.MANUAL_ENTRIES)

    @cached_property
    def chart_requests(self) -> DataFrame:
        """Ticker and date filters set by dashboard users."""
        return self._read("chart_requests", schemas.CHART_REQUESTS)

    @cached_property
    def stored_gold(self) -> DataFrame:
        """A stored snapshot of Gold."""
        return self._read("stored_gold", schemas.GOLD.schema)

    @cached_property
    def stored_serving(self) -> DataFrame:
        """A snapshot of the serving table after loads and manual edits."""
        return self._read("stored_serving", schemas.DUMPED_SERVING)

    @cached_property
    def calendar(self) -> TradingCalendar:
        """The trading calendar."""
        return TradingCalendar.from_table(
            self._read("market_days", schemas.MARKET_DAYS)
        )

    @cached_property
    def bars(self) -> DataFrame:
        """The latest version of the bar for each ticker and date."""
        return current_bars(self.silver)

    @cached_property
    def sliding_bars(self) -> DataFrame:
        """Same as ``bars``, partitioned to allow for the replicated rows sorted by sliding min/max and moments."""
        return current_bars(self.silver, fan_out=SLIDING_FAN_OUT)

    @cached_property
    def gold(self) -> DataFrame:
        """All current bars with their KPIs, computed on the fly."""
        return gold_rows(self.bars)

    @cached_property
    def today(self) -> Column:
        """The latest bar date across all tickers, as a scalar subquery."""
        return latest_date(self.silver)

    @cached_property
    def latest_run(self) -> date:
        """The latest run date in Silver."""
        return get_run_date_range(self.silver)[1]

    @cached_property
    def latest_day(self) -> date:
        """The latest bar date across all tickers, collected to the driver, or the current date if there are no bars."""
        return self.silver.agg(F.max("date")).first()[0] or date.today()
