"""Explicit schemas for all tables. The library never infers a schema from data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_DOUBLE = DoubleType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_PRICE = DecimalType(10, 4)
_PERCENT = DecimalType(8, 4)

BAR_KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")
PROVIDER_COLUMNS = ("date", *BAR_VALUES)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, unique key, and not-null and length constraints."""

    schema: StructType
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def allows_null(self, column: str) -> bool:
        return column not in (*self.keys, *self.required)


def _schema(*base_fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


RESPONSES = _schema(
    fetch_id=_LONG,
    ticker=_TEXT,
    run_date=_DATE,
    attempt=IntegerType(),
    fetched_at=_TIMESTAMP,
    error=_TEXT,
    body=_TEXT,
)
FUNDS = _schema(
    ticker=_TEXT, sector=_TEXT, fund_name=_TEXT, listed_on=_DATE, delisted_on=_DATE
)
MARKET_DAYS = _schema(date=_DATE, is_open=_BOOLEAN, holiday=_TEXT)
FUND_ACTIONS = _schema(
    action_id=_LONG, ticker=_TEXT, ex_date=_DATE, kind=_TEXT, price_factor=_DOUBLE
)
MANUAL_ENTRIES = _schema(
    entry_id=_LONG,
    date=_DATE,
    ticker=_TEXT,
    close=_DOUBLE,
    daily_return_pct=_DOUBLE,
    ma_signal=_TEXT,
)
CHART_REQUESTS = _schema(
    request_id=_LONG, tickers=ArrayType(_TEXT), start_date=_DATE, end_date=_DATE
)

_BAR = _schema(date=_DATE, ticker=_TEXT, **dict.fromkeys(PRICES, _DOUBLE), volume=_LONG)

BRONZE = _schema(
    ticker=_TEXT,
    run_date=_DATE,
    **dict.fromkeys(PROVIDER_COLUMNS, _TEXT),
    ingest_ts=_TEXT,
)
QUARANTINE = _schema(*BRONZE, reason=_TEXT)
SILVER = _schema(*_BAR, ingest_ts=_TEXT, run_date=_DATE)

CURRENT_SILVER = TableSpec(SILVER, BAR_KEY)
COMPACTED_SILVER = TableSpec(_schema(*SILVER, versions=_LONG, first_run=_DATE), BAR_KEY)

GOLD = TableSpec(
    _schema(
        *_BAR,
        daily_return_pct=_DOUBLE,
        monthly_return_pct=_DOUBLE,
        ma_50=_DOUBLE,
        ma_200=_DOUBLE,
        ma_signal=_TEXT,
        avg_volume_30d=_LONG,
        volume_spike=_BOOLEAN,
        high_low_range_pct=_DOUBLE,
    ),
    BAR_KEY,
)

SERVING = TableSpec(
    _schema(
        date=_DATE,
        ticker=_TEXT,
        close=_PRICE,
        daily_return_pct=_PERCENT,
        monthly_return_pct=_PERCENT,
        ma_50=_PRICE,
        ma_200=_PRICE,
        ma_signal=_TEXT,
        avg_volume_30d=_LONG,
        volume_spike=_BOOLEAN,
        high_low_range_pct=_PERCENT,
        ingest_ts=_TIMESTAMP,
    ),
    keys=("date", "ticker"),
    required=("close",),
    max_lengths={"ticker": 10, "ma_signal": 10},
)

# Schema of a serving table dump. Decimals become doubles, and volume is included for the volume spike chart.
DUMPED_SERVING = _schema(
    *(col for col in GOLD.schema if col.name not in ("open", "high", "low")),
    ingest_ts=_TIMESTAMP,
)

REPLACED_BARS = TableSpec(
    _schema(run_date=_DATE, ticker=_TEXT, date=_DATE), ("run_date", *BAR_KEY)
)

LIVE_GOLD = TableSpec(_schema(*GOLD.schema, run_date=_DATE), BAR_KEY)

_QUOTE = _schema(
    date=_DATE, run_date=_DATE, ingest_ts=_TEXT, close=_DOUBLE, volume=_LONG
)
PRICE_BOARD = TableSpec(
    _schema(
        ticker=_TEXT,
        date=_DATE,
        latest_close=_DOUBLE,
        volume=_LONG,
        day_change_pct=_DOUBLE,
        quotes=ArrayType(_QUOTE),
    ),
    ("ticker",),
)

_FEED_COUNTS = _schema(
    window_start=_TIMESTAMP, rows_in=_LONG, rejected=_LONG, late_bars=_LONG
)
FEED_TICKER_COUNTS = TableSpec(
    _schema(*_FEED_COUNTS, ticker=_TEXT), ("window_start", "ticker")
)
FEED_HOURS = TableSpec(_schema(*_FEED_COUNTS, tickers=_LONG), ("window_start",))

KNOWN_VOLUMES = TableSpec(
    _schema(ticker=_TEXT, date=_DATE, run_date=_DATE, volume=_LONG), BAR_KEY
)
SPIKE_ALERTS = TableSpec(
    _schema(*KNOWN_VOLUMES.schema, avg_volume_30d=_LONG, volume_ratio=_DOUBLE), BAR_KEY
)

INCIDENTS = TableSpec(
    _schema(
        ticker=_TEXT,
        first_failure=_TIMESTAMP,
        last_failure=_TIMESTAMP,
        failures=_LONG,
        retries_exhausted=_BOOLEAN,
    ),
    ("ticker", "first_failure"),
)
