"""Convert a table of bars produced by an external tool into raw Bronze rows."""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from barmill import schemas

# pandas serializes a two-level MultiIndex column under a name like ('Close', 'ABC').
_MULTI_INDEX_PATTERN = re.compile(r"\('(.*?)', .*\)")


def _normalize_column_name(name: str) -> str:
    match = _MULTI_INDEX_PATTERN.fullmatch(name)
    return (match[1] if match else name).lower()


def as_raw_rows(
    bars: DataFrame, run_date: date, fetched_at: datetime, ticker: str | None = None
) -> DataFrame:
    """Cast ``bars`` to Bronze string columns, adding the run date and the UTC fetch timestamp.

    Column names are matched case-insensitively. The first of any duplicate names is used; missing columns are null.
    ``ticker`` supplies the ticker for a table that has no such column.
    """
    names = [_normalize_column_name(name) for name in bars.columns]

    def get_string_column(name: str) -> Column:
        return (col(f"_{names.index(name)}") if name in names else lit(None)).cast(
            "string"
        )

    columns = {name: get_string_column(name) for name in schemas.BRONZE.names}
    fetched_at_utc = (
        fetched_at.astimezone(UTC).replace(tzinfo=None)
        if fetched_at.tzinfo
        else fetched_at
    )
    columns |= {"run_date": lit(run_date), "ingest_ts": lit(fetched_at_utc.isoformat())}
    if ticker is not None:
        columns["ticker"] = lit(ticker)
    positional_df = bars.toDF(*(f"_{index}" for index in range(len(names))))
    return positional_df.select(*(expr.alias(name) for name, expr in columns.items()))
