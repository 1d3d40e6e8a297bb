"""Bronze quality reports: cleaning outcomes, cast failures and missing bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from barmill.functions.indicators import nan_to_null
from barmill.operators.cleaning import is_valid, reject_reason, cast_to_silver_types
from barmill.operators.skew import repartition_for_fan_out
from barmill.operators.trading_calendar import TradingCalendar
from barmill.schemas import BAR_KEY, PRICES, PROVIDER_COLUMNS

ARRIVAL_STATUSES = ("landed", "late", "rejected", "missing")


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Count each run's raw rows by cleaning outcome: rejected (by first failed rule), duplicate or retained."""
    reason = col("reason")
    is_valid_row = reason.isNull()
    counts = (
        cast_to_silver_types(raw)
        .withColumn("reason", reject_reason())
        .groupBy("run_date")
        .agg(
            count("*").alias("rows_in"),
            count_if(reason.startswith("missing_")).alias("missing_required"),
            count_if(reason == "bad_close").alias("bad_close"),
            count_if(reason == "bad_volume").alias("bad_volume"),
            count_if(is_valid_row).alias("duplicates"),
            count_distinct(when(is_valid_row, col("ticker")), "date").alias("rows_out"),
        )
    )
    return counts.withColumn("duplicates", col("duplicates") - col("rows_out"))


def _column_profile(name: str) -> Column:
    """Build an aggregate expression that profiles one column from its cast value and its ``has_<name>`` flag."""
    value = col(name)
    non_nan_value = nan_to_null(value) if name in PRICES else value
    numeric_value = lit(None) if name == "date" else non_nan_value
    non_empty_count = count_if(col(f"has_{name}"))
    return struct(
        lit(name).alias("column_name"),
        (count("*") - non_empty_count).alias("missing"),
        (non_empty_count - count(value)).alias("unreadable"),
        (count(value) - count(non_nan_value)).alias("not_a_number"),
        count(non_nan_value).alias("readable"),
        F.min(numeric_value.cast("double")).alias("min_value"),
        F.max(numeric_value.cast("double")).alias("max_value"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Return missing, unparseable, NaN and parsed value counts, plus min and max, per run and provider column."""
    typed_rows = cast_to_silver_types(
        raw.withColumns({f"has_{name}": col(name) != "" for name in PROVIDER_COLUMNS})
    )
    profiles = typed_rows.groupBy("run_date").agg(
        array(*map(_column_profile, PROVIDER_COLUMNS)).alias("profiles")
    )
    return profiles.select("run_date", inline("profiles"))


def arrival_audit(
    raw: DataFrame, funds: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Assign one of ``ARRIVAL_STATUSES`` to each listed fund and trading day within the range of run dates."""
    start_date = greatest("listed_on", raw.select(F.min("run_date")).scalar())
    end_date = least("delisted_on", raw.select(F.max("run_date")).scalar())
    expected = (
        repartition_for_fan_out(funds.filter(raw.exists()), "ticker")
        .select("ticker", start_date.alias("first"), end_date.alias("last"))
        .select(
            "ticker",
            explode(calendar.days_between(col("first"), col("last"))).alias("date"),
        )
    )
    received = (
        cast_to_silver_types(raw)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("raw_rows"),
            F.min(when(is_valid(), col("run_date"))).alias("first_valid_run"),
        )
    )
    status = (
        when(isnull("raw_rows"), "missing")
        .when(isnull("first_valid_run"), "rejected")
        .when(col("first_valid_run") > col("date"), "late")
        .otherwise("landed")
    )
    return expected.join(received, list(BAR_KEY), "left").select(
        *BAR_KEY,
        status.alias("status"),
        coalesce("raw_rows", lit(0)).alias("raw_rows"),
        "first_valid_run",
    )
