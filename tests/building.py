"""Helpers for building small test tables."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill import schemas

START = date(2023, 1, 2)

_TABLES = {
    "bronze_bars": schemas.BRONZE,
    "silver_bars": schemas.SILVER,
    "provider_responses": schemas.RESPONSES,
    "funds": schemas.FUNDS,
    "market_days": schemas.MARKET_DAYS,
    "fund_actions": schemas.FUND_ACTIONS,
    "manual_entries": schemas.MANUAL_ENTRIES,
    "chart_requests": schemas.CHART_REQUESTS,
    "stored_gold": schemas.GOLD.schema,
    "stored_serving": schemas.DUMPED_SERVING,
}


def day(number: int) -> date:
    return START + timedelta(number)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in _TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_silver_row(
    ticker: str,
    number: int,
    close: float = 10.0,
    volume: int = 100,
    run: int | None = None,
    **others,
) -> dict:
    """Build a Silver row for day offset ``number``, loaded on day offset ``run`` (default: the same day)."""
    prices = dict.fromkeys(schemas.PRICES, float(close))
    run_date = day(number if run is None else run)
    return {
        "ticker": ticker,
        "date": day(number),
        "run_date": run_date,
        **prices,
        "volume": volume,
        **others,
    }


def make_silver_series(ticker: str, closes: Sequence[float]) -> list[dict]:
    """Build one Silver row per closing price, on consecutive days."""
    return [
        make_silver_row(ticker, offset, close) for offset, close in enumerate(closes)
    ]


def make_bronze_row(
    ticker: str | None,
    number: int,
    close: str | None = "10",
    run: int | None = None,
    **others,
) -> dict:
    """Build a Bronze row for day offset ``number``, ingested at 22:00 on day offset ``run`` (default: the same day)."""
    run_date = day(number if run is None else run)
    values = {
        "date": str(day(number)),
        "close": close,
        "volume": "100",
        "ingest_ts": f"{run_date}T22:00:00",
    }
    return {"ticker": ticker, "run_date": run_date, **values, **others}


def make_response(
    fetch_id: int, ticker: str, number: int, body: str | None, **others
) -> dict:
    """Build a successful first-attempt provider response for the run on day offset ``number``."""
    values = {
        "attempt": 1,
        "fetched_at": datetime.fromisoformat(f"{day(number)}T22:00:00"),
        "body": body,
    }
    return {
        "fetch_id": fetch_id,
        "ticker": ticker,
        "run_date": day(number),
        **values,
        **others,
    }


def make_quote_body(number: int, close: float) -> str:
    return f"Date,Close,Volume\n{day(number)},{close},100\n"


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values into a list, sorted by ``order_by`` if given."""
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]
