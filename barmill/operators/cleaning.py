"""Clean raw Bronze rows into Silver rows: type casting, validation and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull, isnull, struct, when

from barmill import schemas
from barmill.functions.evaluation import built_once, evaluate_once
from barmill.functions.parsing import empty_to_null, to_day, to_price, to_volume
from barmill.operators.keyed import greatest_per_key

RUN_KEY = ("run_date", *schemas.BAR_KEY)

# Within a run, keep the latest fetch of each bar; the value columns are only tie-breakers.
FETCH_ORDER = ("ingest_ts", "close", "volume", "open", "high", "low")

# The parsed columns that the validation rules check.
_VALIDATED_COLUMNS = ("date", "close", "volume")


@built_once
def _typed_columns() -> dict[str, Column]:
    parsers = {
        "date": to_day,
        **dict.fromkeys(schemas.PRICES, to_price),
        "volume": to_volume,
    }
    parsers |= dict.fromkeys(("ticker", "ingest_ts"), empty_to_null)
    return {name: parse(col(name)) for name, parse in parsers.items()}


def cast_to_silver_types(raw: DataFrame) -> DataFrame:
    """Cast raw columns to their Silver types; empty or unparseable strings become null. Other columns are kept."""
    validated = {
        name: expr
        for name, expr in _typed_columns().items()
        if name in _VALIDATED_COLUMNS
    }
    unvalidated = {
        name: expr
        for name, expr in _typed_columns().items()
        if name not in _VALIDATED_COLUMNS
    }
    other_cols = [name for name in raw.columns if name not in _VALIDATED_COLUMNS]
    return raw.select(*other_cols, evaluate_once(**validated)).withColumns(unvalidated)


@built_once
def reject_reason() -> Column:
    """Return the first validation rule that a typed row fails, or null for a valid row."""
    close, volume = col("close"), col("volume")
    return (
        when(isnull("date"), "missing_date")
        .when(isnull("ticker"), "missing_ticker")
        .when(close.isNull() | isnan(close), "missing_close")
        .when(volume.isNull(), "missing_volume")
        .when(close <= 0, "bad_close")
        .when(volume < 0, "bad_volume")
    )


def is_valid() -> Column:
    """Return whether a typed row passes all validation rules."""
    return reject_reason().isNull()


def valid_rows(raw: DataFrame) -> DataFrame:
    """Return the typed rows that pass validation, including duplicates."""
    return cast_to_silver_types(raw).filter(is_valid()).select(*schemas.SILVER.names)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, each with its rejection ``reason``."""
    typed_df = cast_to_silver_types(
        raw.withColumn("_text", struct(*schemas.BRONZE.names))
    )
    return typed_df.select("_text.*", reject_reason().alias("reason")).filter(
        isnotnull("reason")
    )


def clean(raw: DataFrame) -> DataFrame:
    """Build Silver rows by keeping the most recently fetched valid row per run date, ticker and date."""
    return greatest_per_key(valid_rows(raw), RUN_KEY, FETCH_ORDER)
