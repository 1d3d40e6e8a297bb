"""Incremental KPI computation for the latest bars, or for bars affected by new, late or corrected data.

Look-back windows are measured in bars, which can't be pushed down as a scan filter. Instead, the history is pruned to
a date range that usually covers the look-back. Tickers with too few bars in that range fall back to their full history.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, date_sub, lit

from barmill.operators.bars import current_bars, lead_bars, latest_versions
from barmill.operators.filters import filter_through_date
from barmill.operators.kpis import SLOW_BARS, with_kpis
from barmill.operators.skew import BROADCAST_ROWS, HARMLESS_ROWS, broadcast_if_small
from barmill.schemas import BAR_KEY
from barmill.session import materialize

# Number of preceding bars needed to compute a bar's KPIs.
LOOK_BACK_BARS = SLOW_BARS - 1

_MAX_NAMED_TICKERS = 2_000


def _estimate_calendar_days(num_bars: int) -> int:
    return num_bars * 8 // 5 + 12


def _days_before(day: date, days: int) -> date:
    return date.fromordinal(max(day.toordinal() - days, 1))


def _needs_full_history(start_date: Column, look_back_bars: int) -> Column:
    """Return an aggregate that flags a ticker with too few bars before ``start_date`` or too many rows for one task.

    A run stores a bar for its own run date only once, so those rows can be counted without deduplication.
    """
    min_prior_bars = count_if(
        (col("run_date") == col("date")) & (col("date") < start_date)
    )
    return ((min_prior_bars < look_back_bars) & (F.max("date") >= start_date)) | (
        count("*") > HARMLESS_ROWS
    )


def _combine_current_bars(recent: DataFrame, full_history: DataFrame) -> DataFrame:
    """Return the current bars from ``recent`` and the fallback tickers' ``full_history``, deduplicated first."""
    return current_bars(recent.unionByName(latest_versions(full_history)), hot=[])


def bars_since(silver: DataFrame, start_date: date, look_back_bars: int) -> DataFrame:
    """Return current bars from ``start_date``, plus at least ``look_back_bars`` prior bars per ticker if available."""
    recent = silver.filter(
        col("date") >= _days_before(start_date, _estimate_calendar_days(look_back_bars))
    )
    flags = recent.groupBy("ticker").agg(
        _needs_full_history(lit(start_date), look_back_bars).alias("unusual")
    )
    fallback = flags.filter("unusual").select("ticker")
    fallback_tickers = [ticker for (ticker,) in fallback.take(_MAX_NAMED_TICKERS + 1)]
    if len(fallback_tickers) <= _MAX_NAMED_TICKERS:
        is_fallback = col("ticker").isin(fallback_tickers)
        return _combine_current_bars(
            recent.filter(~is_fallback), silver.filter(is_fallback)
        )
    fallback = broadcast_if_small(fallback)
    return _combine_current_bars(
        recent.join(fallback, "ticker", "left_anti"),
        silver.join(fallback, "ticker", "left_semi"),
    )


def recompute_affected_bars(
    history: DataFrame,
    changed_keys: DataFrame,
    read_from: Callable[[date], DataFrame] | None = None,
) -> DataFrame:
    """Return the current bars of the Silver ``history`` affected by ``changed_keys``, with recomputed KPIs.

    A ticker's bars are affected from its earliest changed date onward. KPI windows include no later bars
    and at most 199 preceding bars, so older bars are dropped before any KPI is computed. If the changed
    tickers fit in a broadcast, most of the history is pruned before the shuffle.

    ``read_from`` reads the history from a given date, for stores that prune better than a filter on ``date``.
    """
    restart_dates = changed_keys.groupBy("ticker").agg(F.min("date").alias("_restart"))
    ticker_count, min_restart_date = restart_dates.agg(
        count("*"), F.min("_restart")
    ).first()
    if ticker_count <= BROADCAST_ROWS:
        look_back_days = _estimate_calendar_days(LOOK_BACK_BARS)
        scan_start = _days_before(min_restart_date or date.max, look_back_days)
        recent = (
            read_from(scan_start)
            if read_from
            else history.filter(col("date") >= scan_start)
        )
        in_range = col("date") >= date_sub("_restart", look_back_days)
        grouped = (
            recent.join(broadcast(restart_dates), "ticker")
            .filter(in_range)
            .groupBy("ticker", "_restart")
        )
        flags = broadcast(
            materialize(
                grouped.agg(
                    _needs_full_history(col("_restart"), LOOK_BACK_BARS).alias(
                        "_unusual"
                    )
                )
            )
        )
        prunable, fallback = (
            flags.filter(predicate).drop("_unusual")
            for predicate in ("NOT _unusual", "_unusual")
        )
        bars = _combine_current_bars(
            recent.join(prunable, "ticker").filter(in_range),
            history.join(fallback, "ticker"),
        )
    else:
        bars = current_bars(history).join(restart_dates.hint("merge"), "ticker")
    inputs = bars.withColumn("_reach", lead_bars("date", LOOK_BACK_BARS)).filter(
        "_reach IS NULL OR _reach >= _restart"
    )
    return with_kpis(inputs).filter("date >= _restart").drop("_restart", "_reach")


def recompute_for_run(
    history: DataFrame,
    run_date: date,
    previous_run: date | None = None,
    deleted_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply ``recompute_affected_bars`` to the rows stored by the ``run_date`` run, excluding future-dated bars.

    ``previous_run`` is the run date for which the KPIs were last computed. If given, the intervening runs
    are included, as are previously future-dated bars that are now due. ``deleted_keys`` holds the
    keys of rows that a rerun removed from the history.
    """
    due = filter_through_date(history, run_date)
    is_new = col("run_date") == run_date
    if previous_run is not None:
        is_new |= (col("run_date") > previous_run) | (col("date") > previous_run)
    new_keys = due.filter(is_new).select(*BAR_KEY)
    return recompute_affected_bars(
        due,
        (
            new_keys
            if deleted_keys is None
            else new_keys.union(deleted_keys.select(*BAR_KEY))
        ),
    )
