"""Volume spike alerts, evaluated point-in-time as each run arrives.

Every version of a bar must be evaluated, so a ticker's rows can't be deduplicated first. Instead they are split into
spans of whole runs. A span only needs each day's latest bar as of its start, so spans are evaluated in parallel.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lead,
    lit,
    min_by,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from barmill import schemas
from barmill.functions.indicators import volume_ratio
from barmill.operators.bars import latest_versions
from barmill.operators.keyed import insert_missing
from barmill.operators.kpis import VOLUME_BARS
from barmill.operators.skew import HARMLESS_ROWS, repartition_for_fan_out
from barmill.schemas import BAR_KEY
from barmill.session import materialize
from barmill.sources.parquet_table import Batch, ParquetTable
from barmill.streaming.batches import start_merge_stream

_SPIKE_SCHEMA = (
    "ticker string, date date, run_date date, volume bigint, avg_volume_30d bigint"
)
_INT64_SPLIT_BASE = 2**32
_SPANS_PER_CALL = 256


def _point_in_time_avg_volumes(
    day_ids: np.ndarray,
    span_start_ids: np.ndarray,
    run_dates: np.ndarray,
    volumes: np.ndarray,
    target_indices: np.ndarray,
) -> np.ndarray:
    """Return the rounded 30-bar average volume of each version at ``target_indices``, as of its run.

    Inputs must be sorted by day and run. ``day_ids`` numbers days consecutively across spans, and ``span_start_ids``
    holds the first day ID of each version's span. The vectorized loop looks back one day per iteration, with an as-of
    lookup of that day's latest version. Volumes are summed as high and low 32-bit halves to avoid overflow.
    """
    sort_keys = day_ids * _INT64_SPLIT_BASE + run_dates
    volume_halves = np.stack(np.divmod(volumes, _INT64_SPLIT_BASE))
    sums = volume_halves[:, target_indices]
    counts = np.ones(len(target_indices), np.int64)
    max_lag = day_ids - span_start_ids
    active = np.flatnonzero(max_lag[target_indices] > 0)
    lag = 1
    while len(active):
        row_indices = target_indices[active]
        asof_indices = (
            np.searchsorted(
                sort_keys,
                sort_keys[row_indices] - lag * _INT64_SPLIT_BASE,
                side="right",
            )
            - 1
        )
        has_match = day_ids[asof_indices] == day_ids[row_indices] - lag
        sums[:, active] += volume_halves[:, asof_indices] * has_match
        counts[active] += has_match
        active = active[(counts[active] < VOLUME_BARS) & (max_lag[row_indices] > lag)]
        lag = lag + 1
    high_quotient, remainder = np.divmod(sums[0], counts)
    return high_quotient * _INT64_SPLIT_BASE + (
        2 * (remainder * _INT64_SPLIT_BASE + sums[1]) + counts
    ) // (2 * counts)


def _detect_spikes_in_spans(rows: pa.Table) -> pa.Table:
    """Return the new versions that are volume spikes. ``rows`` must contain complete spans."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("ticker", "span", "date", "run_date")]
    )
    ticker_ids = rows["ticker"].combine_chunks().dictionary_encode().indices
    dates, run_dates = (
        rows[name].cast(pa.int32()).to_numpy() for name in ("date", "run_date")
    )
    is_span_start = np.append(
        True, (np.diff(ticker_ids) != 0) | (np.diff(rows["span"]) != 0)
    )
    day_ids = np.cumsum(is_span_start | np.append(True, np.diff(dates) != 0))
    volumes = rows["volume"].to_numpy()
    new_indices = np.flatnonzero(rows["is_new"])
    averages = _point_in_time_avg_volumes(
        day_ids,
        np.maximum.accumulate(day_ids * is_span_start),
        run_dates,
        volumes,
        new_indices,
    )
    versions = rows.select([*BAR_KEY, "run_date", "volume"]).take(new_indices)
    return versions.append_column("avg_volume_30d", pa.array(averages)).filter(
        volumes[new_indices] - averages > averages
    )


def split_into_spans(
    incoming: DataFrame, existing: DataFrame, span_rows: int = HARMLESS_ROWS
) -> DataFrame:
    """Tag ``incoming`` versions with ``span`` and ``is_new``, and add the latest versions as of each span's start."""
    running_count = F.sum("count").over(
        Window.partitionBy("ticker").orderBy("run_date")
    )
    span = floor((running_count - col("count")) / span_rows)
    run_spans = incoming.groupBy("ticker", "run_date").count().withColumn("span", span)
    new_versions = materialize(
        incoming.join(run_spans.drop("count").hint("merge"), ["ticker", "run_date"])
    )
    last_spans = new_versions.groupBy("ticker").agg(F.max("span").alias("last_span"))
    # Forward-fill each version from the span after its own through the span that contains the bar's next version.
    latest_per_span = latest_versions(
        new_versions.unionByName(existing.withColumn("span", lit(-1))), ["date", "span"]
    )
    next_version_span = lead("span").over(Window.partitionBy(*BAR_KEY).orderBy("span"))
    validity_ranges = latest_per_span.join(last_spans, "ticker").withColumn(
        "until", coalesce(next_version_span, "last_span")
    )
    forward_filled = validity_ranges.filter("span < until").withColumn(
        "span", explode(expr("sequence(span + 1, until)"))
    )
    return new_versions.withColumn("is_new", lit(True)).union(
        forward_filled.select(*new_versions.columns, lit(False))
    )


def find_first_spikes(
    incoming: DataFrame, existing: DataFrame, span_rows: int = HARMLESS_ROWS
) -> DataFrame:
    """Return each bar's earliest spike in ``incoming``. ``existing`` holds the latest bars from earlier runs."""
    num_rows, num_tickers = incoming.agg(
        count("*"), approx_count_distinct("ticker")
    ).first()
    num_buckets = math.ceil(num_rows / span_rows + num_tickers / _SPANS_PER_CALL) or 1
    bucketed = split_into_spans(incoming, existing, span_rows).withColumn(
        "call", pmod(xxhash64("ticker", "span"), lit(num_buckets))
    )
    spikes = (
        repartition_for_fan_out(bucketed, "call")
        .groupBy("call")
        .applyInArrow(_detect_spikes_in_spans, _SPIKE_SCHEMA)
    )
    earliest = (
        min_by(name, "run_date").alias(name)
        for name in ("run_date", "volume", "avg_volume_30d")
    )
    alerts = spikes.groupBy(*BAR_KEY).agg(*earliest)
    return alerts.withColumn(
        "volume_ratio", volume_ratio(col("volume"), col("avg_volume_30d"))
    )


def raise_spike_alerts(
    cleaned: DataFrame,
    alerts: ParquetTable,
    volumes: ParquetTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Insert into ``alerts`` the first version of each bar that was a volume spike as of its run.

    ``cleaned`` is a stream of Silver rows that must deliver complete runs in date order. ``volumes`` is the state table.
    It is written last, so a replayed micro-batch is either skipped or evaluated against the same state as before.
    """

    def merge_batch(rows: DataFrame, batch_id: Batch) -> None:
        volumes.recover()
        alerts.merge(
            materialize(find_first_spikes(rows, volumes.read())),
            partial(insert_missing, keys=BAR_KEY),
            batch_id,
        )
        volumes.merge(
            rows,
            lambda existing, incoming: latest_versions(existing.unionByName(incoming)),
        )

    return start_merge_stream(
        cleaned.select(*schemas.KNOWN_VOLUMES.columns), merge_batch, checkpoint, every
    )
