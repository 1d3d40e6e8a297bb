"""Reports on calls to the price provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    split,
)

from barmill.functions import csv_text
from barmill.operators.answers import OUTCOMES, deduplicate_calls
from barmill.operators.skew import repartition_for_fan_out
from barmill.schemas import PROVIDER_COLUMNS


def run_summary(responses: DataFrame, funds: DataFrame) -> DataFrame:
    """Count the uploaded, skipped, failed, unrequested and retried funds in each run."""
    calls = deduplicate_calls(responses).join(
        funds.select("ticker", lit(True).alias("tracked")), "ticker", "left"
    )
    is_tracked = col("tracked")
    counts = calls.groupBy("run_date").agg(
        *(
            count_if(is_tracked & (col("outcome") == outcome)).alias(outcome)
            for outcome in OUTCOMES
        ),
        count(is_tracked).alias("asked"),
        count_if(is_tracked & col("retried")).alias("retried"),
    )
    unrequested_count = funds.select(count("*")).scalar() - col("asked")
    return counts.select(
        "run_date", *OUTCOMES, unrequested_count.alias("not_asked"), "retried"
    )


def ticker_outcomes(responses: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the ``outcome``, number of ``calls``, ``landed_rows`` and ``last_error`` for each run and fund."""
    # The number of run dates is bounded by the calendar, so they fit in a single array.
    run_dates = responses.select(collect_set("run_date")).scalar()
    expected = repartition_for_fan_out(funds.select("ticker"), "ticker").withColumn(
        "runs", run_dates
    )
    landed_row_count = array_size(csv_text.data_lines(col("answer.lines")))
    calls = deduplicate_calls(responses).withColumn("landed_rows", landed_row_count)
    return (
        expected.select("ticker", explode("runs").alias("run_date"))
        .join(calls, ["ticker", "run_date"], "left")
        .select(
            "run_date",
            "ticker",
            "outcome",
            "calls",
            col("landed_rows").cast("bigint"),
            "last_error",
        )
        .fillna({"outcome": "not_asked", "calls": 0, "landed_rows": 0})
    )


def header_drift(responses: DataFrame) -> DataFrame:
    """Detect schema drift per run by comparing the CSV headers of successful responses with the expected columns."""
    headers = (
        responses.filter(isnull("error"))
        .groupBy(
            "run_date",
            csv_text.header(csv_text.body_lines(col("body"))).alias("header"),
        )
        .agg(count("*").alias("responses"), count_distinct("ticker").alias("tickers"))
        .filter(isnotnull("header"))
    )
    actual = split("header", ",")
    expected = lit(list(PROVIDER_COLUMNS))
    return headers.withColumns(
        {
            "missing_columns": array_join(array_except(expected, actual), ","),
            "extra_columns": array_join(
                F.filter(actual, lambda name: ~name.isin(*PROVIDER_COLUMNS)), ","
            ),
            # array_intersect preserves the order of its first argument.
            "reordered": array_intersect(actual, expected)
            != array_intersect(expected, actual),
        }
    )


def error_patterns(responses: DataFrame) -> DataFrame:
    """Group failed calls by error message, with numbers masked and duplicate lines removed.

    Each affected (ticker, run) pair counts as ``recovered`` if another call returned data, ``empty`` if the successful
    calls returned no data, or ``lost`` if every call failed. This shows which errors are worth retrying.
    """
    masked_lines = split(regexp_replace("error", r"\d+", "#"), r"\s*\n\s*")
    failures = (
        responses.filter(isnotnull("error"))
        .groupBy(
            "ticker",
            "run_date",
            array_join(array_distinct(masked_lines), " / ").alias("pattern"),
        )
        .agg(count("*").alias("failures"))
    )
    outcome_by_column = {"recovered": "uploaded", "empty": "skipped", "lost": "failed"}
    return (
        failures.join(deduplicate_calls(responses), ["ticker", "run_date"])
        .groupBy("pattern")
        .agg(
            F.sum("failures").alias("failures"),
            count_distinct("ticker").alias("tickers"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            *(
                count_if(col("outcome") == outcome).alias(name)
                for name, outcome in outcome_by_column.items()
            ),
        )
    )
