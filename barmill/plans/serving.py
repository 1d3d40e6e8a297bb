"""Jobs that load the declared serving table, enforcing its decimal types, length limits and primary key."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, min_by, struct

from barmill.functions.parsing import parse_fetch_time
from barmill.operators.bars import current_bars
from barmill.operators.conform import accepted_rows, with_rejection_flag
from barmill.operators.filters import filter_through_date
from barmill.operators.incremental import recompute_for_run
from barmill.operators.keyed import changed_rows
from barmill.operators.kpis import with_kpis
from barmill.operators.metrics import ObservedDataFrame
from barmill.operators.skew import fits_one_task
from barmill.session import materialize
from barmill.sources.lake import KeyedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows loaded and rows rejected for violating the table's constraints."""

    loaded: int
    refused: int


def with_fetch_times(history: DataFrame) -> DataFrame:
    """Parse Silver's ``ingest_ts`` into a timestamp to match the declared table's schema."""
    return history.withColumn("ingest_ts", parse_fetch_time(col("ingest_ts")))


def _build_serving_rows(history: DataFrame, run_date: date) -> DataFrame:
    """Return bars through ``run_date`` with KPIs and fetch times. Validation runs later, so KPIs use all bars."""
    return with_kpis(
        current_bars(with_fetch_times(filter_through_date(history, run_date)))
    )


def refresh_serving(
    history: DataFrame, run_date: date, table: KeyedTable
) -> LoadReport:
    """Overwrite the table with KPI rows built from Silver through ``run_date``, skipping constraint violations."""
    flagged = with_rejection_flag(_build_serving_rows(history, run_date), table.spec)
    observed = ObservedDataFrame(
        flagged, loaded=count_if(~col("refused")), refused=count_if("refused")
    )
    table.replace(
        accepted_rows(observed.rows, table.spec), gather=fits_one_task(history)
    )
    report = LoadReport(**observed.values())
    log.info("Refreshed the serving table: %s", report)
    return report


def upsert_serving(
    history: DataFrame,
    run_date: date,
    table: KeyedTable,
    previous_run: date | None = None,
) -> DataFrame:
    """Upsert only new or changed KPI rows and return them with their ``action``.

    If ``previous_run`` (the run date of the last load) is given, only rows that later runs could have
    affected are recomputed and compared. Otherwise the whole table is checked.
    """
    if previous_run is None:
        candidates = _build_serving_rows(history, run_date)
    else:
        candidates = recompute_for_run(
            with_fetch_times(history), run_date, previous_run
        )
    incoming = materialize(
        accepted_rows(with_rejection_flag(candidates, table.spec), table.spec).select(
            *table.spec.columns
        )
    )
    table.recover()
    changes = materialize(
        changed_rows(table.read_near(incoming), incoming, table.spec.keys)
    )
    table.upsert(changes)
    return changes


def insert_entries(entries: DataFrame, table: KeyedTable) -> None:
    """Insert manual entries whose key is not already in the table, keeping the first valid entry per key."""
    spec = table.spec
    first_entry = min_by(struct(*spec.columns), "entry_id").alias("entry")
    accepted = accepted_rows(with_rejection_flag(entries, spec), spec)
    table.insert_missing(
        accepted.groupBy(*spec.keys).agg(first_entry).select("entry.*")
    )
