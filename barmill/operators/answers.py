"""Parse the provider's responses into raw Bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    split,
    struct,
    transform,
    when,
)

from barmill import schemas
from barmill.functions import csv_text
from barmill.functions.clock import format_iso_timestamp
from barmill.functions.parsing import empty_to_null

OUTCOMES = ("uploaded", "skipped", "failed")


def deduplicate_calls(responses_df: DataFrame) -> DataFrame:
    """Deduplicate calls, including retries and reruns, to one row per ticker and run date.

    ``answer`` is the latest successful response that contains data, if any. ``outcome`` is 'uploaded' if
    there is one, 'skipped' if a call succeeded without data, and 'failed' otherwise. ``last_error`` comes from the
    latest failed call, regardless of the outcome.
    """
    succeeded = isnull("error")
    lines = col("lines")
    has_data = succeeded & (array_size(csv_text.data_lines(lines)) > 0)
    calls_df = (
        responses_df.withColumn("lines", csv_text.body_lines(col("body")))
        .groupBy("ticker", "run_date")
        .agg(
            F.max(when(has_data, struct("fetched_at", "fetch_id", lines))).alias(
                "answer"
            ),
            F.min(when(has_data, 0).when(succeeded, 1).otherwise(2)).alias("outcome"),
            bool_or(col("attempt") > 1).alias("retried"),
            count("*").alias("calls"),
            F.max(when(~succeeded, struct("fetched_at", "fetch_id", "error")))[
                "error"
            ].alias("last_error"),
        )
    )
    return calls_df.withColumn("outcome", get(lit(list(OUTCOMES)), "outcome"))


def parse_response_rows(calls_df: DataFrame) -> DataFrame:
    """Explode each deduplicated call's response into one raw row per CSV data line, mapping fields by header name."""
    lines = col("answer.lines")
    exploded_df = calls_df.select(
        "ticker",
        "run_date",
        format_iso_timestamp(col("answer.fetched_at")).alias("ingest_ts"),
        split(csv_text.header(lines), ",").alias("names"),
        transform(csv_text.data_lines(lines), lambda line: split(line, ",")).alias(
            "lines"
        ),
    ).withColumn("fields", explode("lines"))
    fields = {
        name: empty_to_null(
            csv_text.get_field_by_name(col("fields"), col("names"), name)
        )
        for name in schemas.PROVIDER_COLUMNS
    }
    return exploded_df.withColumns(fields).select(*schemas.BRONZE.names)
