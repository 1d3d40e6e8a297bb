"""Incremental daily run that upserts into Gold and the serving tables instead of rebuilding them."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barmill.operators.conform import accepted_rows, with_rejection_flag
from barmill.operators.incremental import recompute_for_run
from barmill.operators.keyed import changed_rows, split_at_first_change
from barmill.plans.ingest import ingest
from barmill.plans.runs import date_range
from barmill.plans.serving import with_fetch_times
from barmill.plans.silver import promote_to_silver
from barmill.schemas import BAR_KEY
from barmill.session import materialize
from barmill.sources.lake import KeyedTable, Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertReport:
    """Counts of a run's changes to the declared serving table and of recomputed rows that violate its constraints.

    ``changes`` holds the rows that were written or removed, with their ``action``.
    """

    inserted: int = 0
    updated: int = 0
    removed: int = 0
    refused: int = 0
    changes: DataFrame | None = field(default=None, compare=False, repr=False)


def record_replaced_keys(lake: Lake, run_dates: Collection[date]) -> None:
    """Record the existing Silver keys for these runs before a rerun overwrites them.

    Gold may depend on rows that are absent from the rerun, so their keys must survive a mid-run failure.
    """
    if existing_runs := set(run_dates).intersection(lake.silver.run_dates()):
        lake.replaced_bars.insert_missing(lake.silver.read(existing_runs))


def _apply_serving_changes(
    recomputed: DataFrame, deleted_keys: DataFrame, table: KeyedTable
) -> UpsertReport:
    spec, keys = table.spec, list(table.spec.keys)
    flagged = with_rejection_flag(recomputed, spec)
    rejected_keys = flagged.filter("refused").select(*keys)
    table.recover()
    affected_keys = recomputed.select(*keys).unionByName(deleted_keys)
    _, existing = split_at_first_change(table.read_near(affected_keys), affected_keys)
    upserts = changed_rows(
        existing, accepted_rows(flagged, spec).select(*spec.columns), keys
    )
    deletes = existing.join(
        rejected_keys.unionByName(deleted_keys), keys, "left_semi"
    ).withColumn("action", lit("removed"))
    changes = materialize(upserts.unionByName(deletes))
    table.upsert(
        changes.filter("action != 'removed'"),
        removed=changes.filter("action = 'removed'"),
    )
    actions = changes.select("action").union(rejected_keys.select(lit("refused")))
    return UpsertReport(
        **dict(actions.groupBy("action").count().collect()), changes=changes
    )


def merge_runs(lake: Lake, first: date, last: date) -> UpsertReport:
    """Merge the changes from Silver runs ``first`` through ``last`` into Gold and both serving tables."""
    previous_run = max(
        (run for run in lake.silver.run_dates() if run < first),
        default=first - timedelta(1),
    )
    lake.replaced_bars.recover()
    replaced_keys = (
        lake.replaced_bars.read()
        .filter(col("run_date").between(first, last))
        .select(*BAR_KEY)
    )
    recomputed = materialize(
        recompute_for_run(
            with_fetch_times(lake.silver.read()), last, previous_run, replaced_keys
        )
    )
    deleted_keys = replaced_keys.join(recomputed, list(BAR_KEY), "left_anti")
    for table in (lake.gold, lake.serving):
        table.upsert(recomputed, removed=deleted_keys)
    report = _apply_serving_changes(recomputed, deleted_keys, lake.declared_serving)
    log.info("Merged the runs from %s through %s: %s", first, last, report)
    return report


def run_upserting(
    lake: Lake, responses: DataFrame, funds: DataFrame, first: date, last: date
) -> UpsertReport:
    """Ingest and clean the runs from ``first`` through ``last``, then merge their changes incrementally.

    Gold and the serving tables must be up to date with earlier runs. The result matches a full rebuild: keys that a
    rerun dropped, or whose rows now violate the declared table's constraints, are deleted. Every stage is idempotent.
    """
    if not lake.gold.read(start=last + timedelta(1)).isEmpty():
        raise ValueError(
            f"Gold holds bars after {last}. Extend the range to its last day, or rebuild it."
        )
    run_dates = date_range(first, last)
    ingest(responses, funds, lake.bronze, run_dates)
    record_replaced_keys(lake, run_dates)
    promote_to_silver(lake.bronze, lake.silver, run_dates)
    return merge_runs(lake, first, last)
