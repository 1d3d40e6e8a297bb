"""Ingestion of provider responses into Bronze."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from barmill.operators.answers import OUTCOMES, parse_response_rows, deduplicate_calls
from barmill.operators.filters import filter_tracked_tickers
from barmill.operators.metrics import ObservedDataFrame
from barmill.sources.bronze import BronzeStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of (tracked ticker, run date) pairs that were ingested, returned no data, or had only failed calls."""

    uploaded: int
    skipped: int
    failed: int


def ingest(
    responses: DataFrame,
    funds: DataFrame,
    bronze: BronzeStore,
    run_dates: Collection[date] | None = None,
) -> IngestReport:
    """Write the latest usable response per tracked ticker to Bronze for each of ``run_dates`` (default: all).

    If a ticker's calls failed or returned no data, nothing is written and its existing data is preserved.
    """
    if run_dates is not None:
        responses = responses.filter(col("run_date").isin(list(run_dates)))
    outcome_counts = {
        outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES
    }
    calls = ObservedDataFrame(
        filter_tracked_tickers(deduplicate_calls(responses), funds), **outcome_counts
    )
    bronze.land(parse_response_rows(calls.rows))
    report = IngestReport(**calls.values())
    log.info("Landed in Bronze: %s", report)
    return report
