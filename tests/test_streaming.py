"""Test that streaming output is independent of arrival order and idempotent when a batch is replayed."""

import random
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from barmill import schemas
from barmill.dataset import Dataset
from barmill.streaming.alerts import find_first_spikes, split_into_spans
from barmill.streaming.batches import start_merge_stream
from barmill.streaming.live import LiveTables
from barmill.streaming.monitors import watch_incidents
from barmill.streaming.replay import replay
from tests.building import make_silver_row, column, day, make_dataframe, make_response
from tests.comparing import assert_same_rows, run_sql_definition


def ingest_batches(batches, input_dir: str, start_query) -> None:
    """Append each batch to ``input_dir`` and restart the streaming query to process it."""
    for batch_df in batches:
        batch_df.write.parquet(input_dir, mode="append")
        start_query(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(input_dir)
        ).awaitTermination()


def replay_with_uncommitted_batch(spark, root, table_name: str, batches) -> LiveTables:
    """Stream batches into a live table, simulating one crash between a batch's write and its checkpoint commit."""
    live_tables = LiveTables(spark, str(root))
    start_query = getattr(live_tables, f"feed_{table_name}")
    ingest_batches(batches[:2], f"{root}/inbox", start_query)
    for commit_file in ("1", ".1.crc"):
        (root / "checkpoints" / table_name / "commits" / commit_file).unlink()
    ingest_batches(batches[2:], f"{root}/inbox", start_query)
    return live_tables


def test_alerts_are_unaffected_by_batch_boundaries_and_replay(
    spark, awkward_dir, tmp_path
):
    silver_df = Dataset(spark, awkward_dir).silver
    batches = [
        silver_df.filter(
            col("run_date").between(day(start_offset), day(start_offset + 84))
        )
        for start_offset in range(0, 425, 85)
    ]
    live_tables = replay_with_uncommitted_batch(spark, tmp_path, "alerts", batches)
    assert_same_rows(
        live_tables.read_alerts(),
        run_sql_definition(awkward_dir, "stream_spike_alerts"),
    )


def test_alert_is_not_retracted_or_duplicated(spark, tmp_path):
    baseline_bars = [
        make_silver_row("A", day_offset, volume=10) for day_offset in range(4)
    ]
    versions = [
        make_silver_row("A", 4, volume=volume, run=run)
        for run, volume in ((4, 10), (5, 60), (6, 10), (7, 900))
    ]
    live_tables = LiveTables(spark, str(tmp_path))
    batches = [
        make_dataframe(spark, schemas.SILVER, rows)
        for rows in (baseline_bars + versions[:3], versions[3:])
    ]
    ingest_batches(batches, f"{tmp_path}/inbox", live_tables.feed_alerts)
    assert live_tables.read_alerts().collect() == [("A", day(4), day(5), 60, 20, 3.0)]


def test_heavily_restated_ticker_is_split_into_spans_and_matches_reference(spark):
    rng = random.Random(6)
    keys = [
        ("HOT", day_offset, run)
        for run in range(60)
        for day_offset in range(run + 1)
        if rng.random() < 0.5
    ]
    keys += [
        (f"T{i}", day_offset, day_offset) for i in range(30) for day_offset in range(60)
    ]
    volumes = {
        key: rng.choice([10, 10, 11, 90])
        for key in sorted(keys, key=lambda key: (key[2], key[1]))
    }
    latest_volumes = {}
    existing_bars = {}
    expected = {}
    for (ticker, day_offset, run), volume in volumes.items():
        latest_volumes.setdefault(ticker, {})[day_offset] = volume
        window_volumes = [
            value
            for offset, value in sorted(latest_volumes[ticker].items())
            if offset <= day_offset
        ][-30:]
        avg_volume = (2 * sum(window_volumes) + len(window_volumes)) // (
            2 * len(window_volumes)
        )
        if run < 10:
            existing_bars[ticker, day_offset] = make_silver_row(
                ticker, day_offset, volume=volume, run=run
            )
        elif volume > 2 * avg_volume:
            expected.setdefault(
                (ticker, day(day_offset)), (day(run), volume, avg_volume)
            )

    incoming_bars = [
        make_silver_row(*key[:2], volume=volume, run=key[2])
        for key, volume in volumes.items()
        if key[2] >= 10
    ]
    input_dfs = [
        make_dataframe(spark, schemas.KNOWN_VOLUMES.schema, rows)
        for rows in (incoming_bars, existing_bars.values())
    ]
    assert {
        row[:2]: row[2:5]
        for row in find_first_spikes(*input_dfs, span_rows=100).collect()
    } == expected
    span_sizes = column(
        split_into_spans(*input_dfs, span_rows=100)
        .filter("ticker = 'HOT'")
        .groupBy("span")
        .count(),
        "count",
    )
    assert len(span_sizes) >= 8 and max(span_sizes) <= 100 + 2 * 60


def test_first_batch_of_new_checkpoint_is_not_treated_as_duplicate(spark, tmp_path):
    incidents = LiveTables(spark, str(tmp_path)).incidents
    for ticker in "AB":
        start_query = partial(
            watch_incidents,
            incidents=incidents,
            checkpoint=f"{tmp_path}/checkpoint-{ticker}",
        )
        failure_df = make_dataframe(
            spark, schemas.RESPONSES, [make_response(1, ticker, 0, None, error="")]
        )
        ingest_batches([failure_df], f"{tmp_path}/inbox-{ticker}", start_query)
    assert column(incidents.read(), "ticker", "ticker") == ["A", "B"]


def test_late_arriving_failure_merges_two_incidents(spark, tmp_path):
    noon = datetime(2023, 1, 2, 12)
    live_tables = LiveTables(spark, str(tmp_path))

    def ingest_failures(*minute_offsets):
        responses = [
            make_response(
                offset,
                "A",
                0,
                None,
                error="",
                fetched_at=noon + timedelta(minutes=offset),
            )
            for offset in minute_offsets
        ]
        ingest_batches(
            [make_dataframe(spark, schemas.RESPONSES, responses)],
            f"{tmp_path}/inbox",
            live_tables.feed_incidents,
        )

    ingest_failures(0, 20)
    assert live_tables.incidents.read().count() == 2
    ingest_failures(10)
    assert live_tables.incidents.read().collect() == [
        ("A", noon, noon + timedelta(minutes=20), 3, False)
    ]


def test_replay_delivers_whole_runs_in_order_and_skips_empty_date_ranges(
    spark, tmp_path
):
    runs_by_batch = []

    def record_run_dates(batch_df, _):
        runs_by_batch.append(column(batch_df, "run_date", "run_date"))

    silver_df = make_dataframe(
        spark,
        schemas.SILVER,
        [
            make_silver_row("A", 11),
            make_silver_row("A", 0),
            make_silver_row("B", 3),
            make_silver_row("B", 0),
            make_silver_row("A", 2),
        ],
    )
    replay(
        silver_df,
        lambda stream_df: start_merge_stream(
            stream_df, record_run_dates, str(tmp_path), None
        ),
        deliveries=4,
    )
    assert runs_by_batch == [[day(0), day(0), day(2)], [day(3)], [day(11)]]
