"""Batch jobs exposed as queries: each runs on a dataset in a new lake and returns the stored output.

Lakes are created in the session's shared directory. If a job depends on an existing layer, that layer is
first seeded with the dataset's table, unchanged.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barmill.dataset import Dataset, get_run_date_range
from barmill.operators.keyed import changed_rows, split_at_first_change
from barmill.plans import gold, ingest, runs, serving, silver, upserts
from barmill.session import materialize, scratch_folder
from barmill.sources.jdbc_table import JdbcTable
from barmill.sources.lake import KeyedTable, Lake
from barmill.sources.parquet_table import by_month
from barmill.sources.run_folders import needs_repartition

DEFAULT_RUN_DATE = date(2024, 3, 1)
DEFAULT_PAST_RUN_DATE = date(2023, 6, 30)


def _create_empty_lake(spark: SparkSession, **layout) -> Lake:
    """Create an empty lake. If a database is configured, its serving tables get unique names to avoid live tables."""
    return Lake.at(
        spark,
        scratch_folder(spark, "lake"),
        serving_name=f"trial_{uuid.uuid4().hex[:12]}",
        **layout,
    )


@contextmanager
def _temporary_serving_lake(spark: SparkSession, **layout) -> Iterator[Lake]:
    """Yield an empty lake and drop its JDBC serving tables on exit."""
    lake = _create_empty_lake(spark, **layout)
    try:
        yield lake
    finally:
        for table in (lake.serving, lake.declared_serving):
            if isinstance(table, JdbcTable):
                table.drop_if_created()


def _snapshot_table(table: KeyedTable) -> DataFrame:
    """Return a serving table's rows as a DataFrame that remains valid after ``_temporary_serving_lake`` exits."""
    return materialize(table.read()) if isinstance(table, JdbcTable) else table.read()


def _with_actions(serving_df: DataFrame, changes: DataFrame) -> DataFrame:
    join_keys = ["date", "ticker"]
    return serving_df.join(
        changes.select(*join_keys, "action"), join_keys, "left"
    ).fillna({"action": "unchanged"})


def _before_latest_run(data: Dataset) -> DataFrame:
    return data.silver.filter(col("run_date") < data.latest_run)


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tracked fund's responses to Bronze as CSV, partitioned by ticker and run date, and read them back.

    Bronze retains the raw data so that it can be reprocessed without refetching. The latest successful, non-empty
    response per ticker and run is used. Each line becomes a row, with fields mapped by the header of the response
    body and kept as strings.
    """
    data = Dataset(spark, data_dir)
    lake = _create_empty_lake(spark)
    ingest.ingest(data.responses, data.funds, lake.bronze)
    return lake.bronze.read()


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and deduplicate every Bronze run, and read the result back from Silver.

    Each run keeps the most recently fetched valid row per ticker and date. Runs are independent,
    so each can be reprocessed on its own.
    """
    lake = _create_empty_lake(spark, bronze_by_ticker=False)
    lake.bronze.land(Dataset(spark, data_dir).bronze)
    silver.promote_to_silver(lake.bronze, lake.silver)
    return lake.silver.read()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPIs as of the latest run and publish them to Gold and the serving table.

    Each row is the current bar for a ticker and date, with its returns, moving averages, trend signal, volume spike
    and range. This is a full rebuild, since a late or corrected bar affects the KPIs of subsequent bars.
    """
    data = Dataset(spark, data_dir)
    with _temporary_serving_lake(spark) as lake:
        gold.rebuild_gold(data.silver, data.latest_run, lake.gold, lake.serving)
    return lake.gold.read_all()


def gold_as_of(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_PAST_RUN_DATE
) -> DataFrame:
    """Rebuild Gold, excluding bars dated after a past run date.

    This restates that day's dashboard using the latest data, including corrections stored later. For a
    point-in-time view, see ``month_end_snapshots``.
    """
    lake = _create_empty_lake(spark)
    gold.rebuild_gold(Dataset(spark, data_dir).silver, run_date, lake.gold)
    return lake.gold.read_all()


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold without the latest run, upsert that run, and return the recomputed rows.

    A daily run changes few rows, so only the affected tickers are recomputed, each from the earliest date
    that the run stored for it. The resulting Gold table matches a full rebuild.
    """
    data = Dataset(spark, data_dir)
    lake = _create_empty_lake(spark, gold_layout=by_month())
    gold.rebuild_gold(_before_latest_run(data), data.latest_run, lake.gold)
    return gold.update_gold(data.silver, data.latest_run, lake.gold)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily pipeline from provider responses to the serving table, and return Gold.

    Silver is seeded with the dataset's history. If any data is ingested, it overwrites that run in Silver; a ticker
    whose calls all failed keeps its older bars. Bars dated after the run are excluded from Gold.
    """
    data = Dataset(spark, data_dir)
    with _temporary_serving_lake(spark) as lake:
        lake.silver.replace_runs(data.silver, needs_repartition(data.silver))
        runs.run_day(lake, data.responses, data.funds, run_date)
    return lake.gold.read_all()


def daily_run_upsert(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert one daily run into Gold and the serving table, and return the serving rows with an ``action`` column.

    The resulting tables match ``daily_run``, but only the affected KPIs are recomputed and only their partitions are
    rewritten. ``action`` is 'inserted', 'updated' or 'unchanged'; rows that no longer fit the schema are deleted.
    """
    data = Dataset(spark, data_dir)
    with _temporary_serving_lake(spark, gold_layout=by_month()) as lake:
        table = lake.declared_serving
        lake.silver.replace_runs(data.silver, needs_repartition(data.silver))
        gold.rebuild_gold(data.silver, run_date, lake.gold, lake.serving)
        serving.refresh_serving(data.silver, run_date, table)
        before = materialize(table.read())
        report = upserts.run_upserting(
            lake, data.responses, data.funds, run_date, run_date
        )
        after = _snapshot_table(table)
    _, affected_before = split_at_first_change(before, report.changes)
    unaffected, affected_after = split_at_first_change(after, report.changes)
    affected_with_actions = _with_actions(
        affected_after, changed_rows(affected_before, affected_after, table.spec.keys)
    )
    return affected_with_actions.unionByName(
        unaffected.withColumn("action", lit("unchanged"))
    )


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all run dates requested from the provider, and return Gold.

    The result matches sequential daily runs, but each stage processes the whole range in a single pass. Dates
    without responses, such as holidays, keep their existing Silver data.
    """
    data = Dataset(spark, data_dir)
    with _temporary_serving_lake(spark) as lake:
        lake.silver.replace_runs(data.silver, needs_repartition(data.silver))
        runs.backfill(
            lake, data.responses, data.funds, *get_run_date_range(data.responses)
        )
    return lake.gold.read_all()


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote half of the pending runs, stop, resume from the stored data, and return Gold.

    A run is pending if it is in Bronze but not fully written to Silver. The second invocation receives no state from
    the first, which shows that recovering from an outage of any length needs no manual progress tracking.
    """
    data = Dataset(spark, data_dir)
    with _temporary_serving_lake(spark, bronze_by_ticker=False) as lake:
        lake.bronze.land(data.bronze, needs_repartition(data.bronze))
        lake.silver.replace_runs(data.silver, needs_repartition(data.silver))
        runs.catch_up(lake, stop_after=len(runs.pending_runs(lake)) // 2)
        runs.catch_up(lake)
    return lake.gold.read_all()


def silver_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the raw rows into an existing Silver store, and return its full contents.

    Every run with raw rows is fully overwritten, even if none of them is valid, so a rerun leaves no stale
    rows. The partitions of all other runs are unchanged.
    """
    data = Dataset(spark, data_dir)
    lake = _create_empty_lake(spark)
    lake.silver.replace_runs(data.silver, needs_repartition(data.silver))
    silver.store_cleaned(data.bronze, lake.silver)
    return lake.silver.read()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to one row per bar, partitioned by bar date, and read it back.

    Readers don't need to deduplicate corrections and can prune partitions by bar date. Each row is the bar's
    latest version, with its version count in ``versions`` and its earliest run date in ``first_run``.
    """
    lake = _create_empty_lake(spark)
    silver.compact(Dataset(spark, data_dir).silver, lake.compacted)
    return lake.compacted.read()


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows with their rejection reasons, partitioned by run date, and read them back.

    Rows are kept verbatim, including duplicates, so that they can be fixed and re-ingested. ``reason`` is
    the first validation rule that a row fails.
    """
    lake = _create_empty_lake(spark)
    silver.quarantine_rejects(Dataset(spark, data_dir).bronze, lake.quarantine)
    return lake.quarantine.read()


def serving_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the KPIs into the declared serving table, and read it back.

    The schema limits decimal precision and string length. Rows that exceed a limit are rejected and counted in
    the log, so that an out-of-range price neither fails the load nor gets truncated.
    """
    data = Dataset(spark, data_dir)
    with _temporary_serving_lake(spark) as lake:
        serving.refresh_serving(data.silver, data.latest_run, lake.declared_serving)
        return _snapshot_table(lake.declared_serving)


def serving_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert manual entries into a populated serving table, and read it back.

    An entry is inserted only if its key is absent, so computed rows are never overwritten. If a key has several
    entries that fit the schema, the earliest is used.
    """
    data = Dataset(spark, data_dir)
    with _temporary_serving_lake(spark) as lake:
        serving.refresh_serving(data.silver, data.latest_run, lake.declared_serving)
        serving.insert_entries(data.manual_entries, lake.declared_serving)
        return _snapshot_table(lake.declared_serving)


def serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest run into a serving table loaded without it, and return its rows with an ``action`` column.

    ``action`` is 'inserted', 'updated' or 'unchanged'. Only inserts and updates are written and nothing is deleted,
    which keeps the daily load small regardless of history length.
    """
    data = Dataset(spark, data_dir)
    prior_history = _before_latest_run(data)
    _, previous_run = get_run_date_range(prior_history)
    with _temporary_serving_lake(spark) as lake:
        serving.refresh_serving(prior_history, previous_run, lake.declared_serving)
        changes = serving.upsert_serving(
            data.silver, data.latest_run, lake.declared_serving, previous_run
        )
        return _with_actions(_snapshot_table(lake.declared_serving), changes)
