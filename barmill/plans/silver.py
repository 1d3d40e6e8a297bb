"""Silver jobs: promote Bronze runs, quarantine rejected rows and compact the history."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, max_by

from barmill.operators.cleaning import clean, rejected_rows
from barmill.operators.keyed import DuplicateKeyError, find_duplicate_keys
from barmill.operators.metrics import ObservedDataFrame
from barmill.schemas import BAR_KEY
from barmill.sources.bronze import BronzeStore
from barmill.sources.lake import KeyedTable
from barmill.sources.run_store import RunStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunsReport:
    """A job's input and output row counts, and the run dates it overwrote."""

    rows_in: int
    rows_out: int
    run_dates: list[date] = field(repr=False)


def _replace_runs(raw: DataFrame, transform, store: RunStore) -> RunsReport:
    """Overwrite every run present in ``raw`` with the output of ``transform``, even if that output is empty."""
    observed_input = ObservedDataFrame(
        raw, rows=count("*"), runs=collect_set("run_date")
    )
    observed_output = ObservedDataFrame(transform(observed_input.rows), rows=count("*"))
    written_runs = store.replace_runs(observed_output.rows)
    input_metrics = observed_input.values()
    store.store_empty(set(input_metrics["runs"]) - written_runs)
    return RunsReport(
        input_metrics["rows"],
        observed_output.values()["rows"],
        sorted(input_metrics["runs"]),
    )


def store_cleaned(raw: DataFrame, silver: RunStore) -> RunsReport:
    """Clean each run in ``raw`` independently and overwrite its Silver partition."""
    report = _replace_runs(raw, clean, silver)
    log.info("Cleaned %d runs into Silver: %s", len(report.run_dates), report)
    return report


def promote_to_silver(
    bronze: BronzeStore, silver: RunStore, run_dates: Collection[date] | None = None
) -> RunsReport:
    """Clean the given Bronze runs (all by default) and write them to Silver in one pass over their files.

    Nothing is written for a run date with no Bronze data, such as a holiday.
    """
    return store_cleaned(bronze.read(run_dates), silver)


def quarantine_rejects(raw: DataFrame, quarantine: RunStore) -> RunsReport:
    """Overwrite each run's quarantine partition with the rows rejected by cleaning and their rejection reasons."""
    report = _replace_runs(raw, rejected_rows, quarantine)
    log.info("Quarantined the rejects of %d runs: %s", len(report.run_dates), report)
    return report


def compact(history: DataFrame, target: KeyedTable) -> None:
    """Compact the Silver history to the latest row per bar, then verify that the written keys are unique."""
    value_columns = [name for name in history.columns if name not in BAR_KEY]
    target.replace(
        history.groupBy(*BAR_KEY).agg(
            *(max_by(name, "run_date").alias(name) for name in value_columns),
            count("*").alias("versions"),
            F.min("run_date").alias("first_run"),
        )
    )
    duplicate = find_duplicate_keys(target.read(), BAR_KEY).first()
    if duplicate:
        raise DuplicateKeyError(
            f"The compacted history holds a bar more than once: {duplicate}"
        )
