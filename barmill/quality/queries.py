"""Entry points for running the data quality reports on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from barmill import schemas
from barmill.dataset import Dataset
from barmill.operators.conform import find_violations
from barmill.operators.filters import filter_through_date
from barmill.quality import (
    fetches,
    provider,
    raw_rows,
    repairs,
    serving_drift,
    sketches,
    stored_bars,
)


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion outcomes for the tracked funds in each run.

    Each fund counts once per run as uploaded, skipped (the response had no data), failed or not
    requested. This distinguishes a holiday from an outage.
    """
    dataset = Dataset(spark, data_dir)
    return provider.run_summary(dataset.responses, dataset.funds)


def ingest_ticker_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's ingestion outcome per run: uploaded, skipped, failed or not requested.

    Breaks down ``ingest_run_summary`` by fund, with the call count, ingested row count and last error, so
    that a gap can be traced to its cause.
    """
    dataset = Dataset(spark, data_dir)
    return provider.ticker_outcomes(dataset.responses, dataset.funds)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in the provider's CSV headers.

    Returns one row per run and header. It warns of schema drift, which would cause a reader that maps columns
    by position to swap prices.
    """
    return provider.header_drift(Dataset(spark, data_dir).responses)


def provider_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report provider error patterns and how often another call recovered the data.

    Returns one row per error message, with numbers masked. High ``lost`` or ``empty`` counts indicate an error that
    the current retry policy does not resolve.
    """
    return provider.error_patterns(Dataset(spark, data_dir).responses)


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's raw rows by cleaning outcome.

    The rejected, duplicate and output counts add up to the input count, so every row dropped between
    Bronze and Silver is accounted for.
    """
    return raw_rows.cleaning_report(Dataset(spark, data_dir).bronze)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each run's Bronze columns to show how many values are lost in casting.

    Returns one row per run and column, with missing, unparseable, NaN and parsed counts and the minimum and
    maximum. A spike in unparseable values means that the provider changed a format.
    """
    return raw_rows.column_profile(Dataset(spark, data_dir).bronze)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each expected bar as on time, late, rejected or missing.

    A bar is expected for each fund and trading day on which it was listed, within the range of run dates. Unlike the
    reports on raw rows, this also detects bars that never arrived.
    """
    dataset = Dataset(spark, data_dir)
    return raw_rows.arrival_audit(dataset.bronze, dataset.funds, dataset.calendar)


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of expected bars delivered by each trading day's run, to find missing and incomplete runs.

    Each row aggregates one day of ``ingest_audit``. A run is 'lost' if no bars arrived on time, and 'thin' if
    fewer than 80% did.
    """
    return repairs.run_completeness(ingest_audit(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges to refetch from the provider to backfill every missing or rejected bar.

    Each row is one request: a ticker and a contiguous range of trading days with no valid bar. ``rejected_days``
    counts the days for which only invalid rows arrived.
    """
    return repairs.refetch_plan(ingest_audit(spark, data_dir))


def approx_bronze_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of the tickers and bars received.

    Cumulative counts merge the monthly sketches, so redelivered keys count once. They track the growth of
    the feed to within about 1% without an exact distinct count over all of Bronze.
    """
    return sketches.monthly_coverage(Dataset(spark, data_dir).bronze)


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that account for a large share of each month's raw rows.

    Includes every ticker with at least 1% of a month's rows and none below 0.5%. These tickers are
    polled too often and are the hot keys in any job that reads Bronze.
    """
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).bronze)


def fetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each bar across repeated fetches.

    A version starts when close or volume differs from the previous fetch, and is valid until the
    next version starts. This supports point-in-time lookups.
    """
    return fetches.build_revision_history(Dataset(spark, data_dir).bronze)


def early_fetch_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in same-day fetches by hour, to help schedule the daily run.

    Each fetch made on the bar's own date is compared with that day's last fetch. The first hour with almost no
    ``unfinished`` fetches is the earliest safe time to run.
    """
    return fetches.early_fetch_error(Dataset(spark, data_dir).bronze)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each ticker receives valid data, and its longest gap.

    Intervals are measured in seconds between a ticker's consecutive valid fetches. The median is its typical
    cadence, and the longest interval indicates its worst outage.
    """
    return fetches.freshness(Dataset(spark, data_dir).bronze)


def silver_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars stored in Silver under multiple run dates.

    Reading Silver without selecting the latest run would double-count these bars. ``conflicting`` distinguishes
    corrections from unchanged duplicates.
    """
    return stored_bars.duplicate_keys(Dataset(spark, data_dir).silver)


def bar_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days bars take to arrive and to receive their last correction.

    Returns one row per latency in days. Once ``settled_share`` is high enough, bars that old can be treated as final.
    """
    return stored_bars.correction_latency(Dataset(spark, data_dir).silver)


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive bars in which a ticker's close is unchanged.

    A stale close passes every validation rule but flattens returns and volatility. ``ongoing`` marks a streak
    that includes the ticker's latest bar.
    """
    return stored_bars.frozen_quotes(Dataset(spark, data_dir).bars)


def unknown_ticker_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored tickers outside the fund universe and suggest a matching fund for each.

    A ticker with the wrong case or extra spaces splits a fund's history in two. ``fund`` is null when there is
    no unique match, which suggests a gap in the universe instead.
    """
    dataset = Dataset(spark, data_dir)
    return repairs.unknown_ticker_matches(dataset.silver, dataset.funds)


def bar_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that pass cleaning but fail consistency checks.

    Returns one row per issue and stored row, including superseded rows. Issues are a missing or impossible price,
    a non-trading or future date, or a ticker outside the universe.
    """
    dataset = Dataset(spark, data_dir)
    return stored_bars.consistency_issues(
        dataset.silver, dataset.funds, dataset.calendar
    )


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze with Silver to find runs that were never promoted or are out of sync.

    Bronze is cleaned again and compared with Silver by bar key. A run's ``status`` is 'in_step', 'out_of_step',
    'not_promoted' or 'no_bronze'. Runs that are 'out_of_step' or 'not_promoted' need to be reprocessed.
    """
    dataset = Dataset(spark, data_dir)
    return stored_bars.reconcile(dataset.bronze, dataset.silver)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of corrected bars on each ticker's KPIs.

    Compares KPIs from the originally stored history with the current KPIs, date by date. One corrected close can
    affect 200 moving average values, and this report shows whether any signal changed as a result.
    """
    return stored_bars.restatement_impact(Dataset(spark, data_dir).silver)


def serving_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Gold values that violate the declared serving table's constraints.

    Returns one row per bar and invalid value: a ticker that is too long or a number that overflows its decimal type.
    Run it before a load, or afterwards to explain the rejected row count.
    """
    dataset = Dataset(spark, data_dir)
    violations = find_violations(
        filter_through_date(dataset.gold, dataset.latest_run), schemas.SERVING
    )
    return violations.select(*schemas.BAR_KEY, "column_name", "reason", "value")


def gold_serving_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored Gold with the serving table and return the mismatched keys.

    'missing' rows were lost in a load, 'refused' rows violate the table's constraints, 'extra' rows were added manually
    or deleted from Gold, and 'different' rows are stale or edited. Differences due to rounding on load are ignored.
    """
    dataset = Dataset(spark, data_dir)
    return serving_drift.filter_mismatches(
        serving_drift.reconcile_by_key(dataset.stored_gold, dataset.stored_serving)
    )
