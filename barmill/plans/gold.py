"""Gold layer jobs: full rebuild and incremental update."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from barmill.operators.bars import current_bars
from barmill.operators.filters import filter_through_date
from barmill.operators.incremental import recompute_for_run
from barmill.operators.kpis import gold_rows
from barmill.operators.skew import fits_one_task
from barmill.session import materialize
from barmill.sources.lake import KeyedTable
from barmill.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)


def rebuild_gold(
    history: DataFrame,
    run_date: date,
    gold: ParquetTable,
    serving: KeyedTable | None = None,
) -> None:
    """Overwrite Gold with the KPIs of all Silver bars dated on or before ``run_date``.

    The serving table is loaded from the written Gold table, so the KPIs are computed once and both tables match.
    A large history is shuffled only by ticker, with no second shuffle for a table partitioned by month.
    """
    should_repartition = fits_one_task(history)
    gold.replace(
        gold_rows(current_bars(filter_through_date(history, run_date))),
        should_repartition,
    )
    if serving is not None:
        serving.replace(gold.read_all(), should_repartition)
    log.info("Rebuilt Gold through %s", run_date)


def update_gold(
    history: DataFrame,
    run_date: date,
    gold: KeyedTable,
    serving: KeyedTable | None = None,
    previous_run: date | None = None,
) -> DataFrame:
    """Recompute the rows affected by one run, upsert them into Gold, and return them.

    ``previous_run`` is the run date of the last Gold update. If given, the update also includes the
    intervening runs and previously future-dated bars that are now due.
    """
    recomputed = materialize(
        recompute_for_run(history, run_date, previous_run).select(*gold.spec.columns)
    )
    gold.upsert(recomputed)
    if serving is not None:
        serving.upsert(recomputed)
    log.info("Updated Gold with the run of %s", run_date)
    return recomputed
