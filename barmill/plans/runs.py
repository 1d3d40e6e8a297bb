"""End-to-end pipeline runs. These are the scheduler's entry points and are safe to retry after a failure."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from barmill.plans.gold import rebuild_gold
from barmill.plans.ingest import ingest
from barmill.plans.silver import promote_to_silver
from barmill.sources.lake import Lake

log = logging.getLogger(__name__)


def date_range(first: date, last: date) -> list[date]:
    """Return every date from ``first`` through ``last``, inclusive."""
    if first > last:
        raise ValueError(f"The first run date {first} lies after the last, {last}.")
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def backfill(
    lake: Lake, responses: DataFrame, funds: DataFrame, first: date, last: date
) -> None:
    """Ingest and clean all runs from ``first`` through ``last``, then rebuild Gold and the serving table.

    Each stage processes the whole range in one pass. Run dates with no Bronze data keep their existing Silver rows.
    """
    run_dates = date_range(first, last)
    ingest(responses, funds, lake.bronze, run_dates)
    promote_to_silver(lake.bronze, lake.silver, run_dates)
    rebuild_gold(lake.silver.read(), last, lake.gold, lake.serving)


def run_day(lake: Lake, responses: DataFrame, funds: DataFrame, run_date: date) -> None:
    """Run the daily pipeline for one run date: ingest, clean, then rebuild Gold and the serving table."""
    backfill(lake, responses, funds, run_date, run_date)


def pending_runs(lake: Lake) -> list[date]:
    """Return the Bronze run dates that have not been fully promoted to Silver, oldest first."""
    return sorted(set(lake.bronze.run_dates()) - set(lake.silver.run_dates()))


def catch_up(lake: Lake, stop_after: int | None = None) -> list[date]:
    """Promote pending runs, bring Gold up to date and return the run dates that are still pending.

    Progress is derived entirely from the stores, so the job can be interrupted at any point and
    resumed. ``stop_after`` limits the number of runs, so a long backlog can be processed in batches.
    Gold is rebuilt only when no runs are pending.
    """
    pending = pending_runs(lake)
    batch = pending[:stop_after]
    promoted = promote_to_silver(lake.bronze, lake.silver, batch).run_dates
    # Also mark runs whose Bronze files contain no rows as complete.
    lake.silver.store_empty(set(batch) - set(promoted))
    remaining = pending[len(batch) :]
    if remaining:
        log.info("Stopped with %d runs still pending", len(remaining))
    elif silver_run_dates := lake.silver.run_dates():
        rebuild_gold(lake.silver.read(), silver_run_dates[-1], lake.gold, lake.serving)
    return remaining
