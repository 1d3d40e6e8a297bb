"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barmill import schemas
from barmill.catalog import QUERIES
from barmill.dashboard.refresh import refresh_dashboard
from barmill.dashboard.served import CHARTS, read_chart
from barmill.plans import gold, ingest, runs, serving, silver, upserts
from barmill.quality import serving_drift
from barmill.session import build_session
from barmill.sources.dropped_files import read_dropped_files
from barmill.sources.lake import FOLDERS, SERVING_NAME, TABLES, Lake
from barmill.sources.parquet_table import by_month
from barmill.streaming.live import LiveTables
from barmill.universe import sector_funds

# Each live table's job, and the schema of the files that it reads.
_STREAMS = {
    "silver": (LiveTables.feed_silver, schemas.BRONZE),
    "board": (LiveTables.feed_board, schemas.BRONZE),
    "hours": (LiveTables.feed_hours, schemas.BRONZE),
    "gold": (LiveTables.feed_gold, schemas.SILVER),
    "alerts": (LiveTables.feed_alerts, schemas.SILVER),
    "incidents": (LiveTables.feed_incidents, schemas.RESPONSES),
}


class Commands:
    """The subcommands, on parsed arguments. A method's docstring is its help text."""

    def __init__(self, args: argparse.Namespace, spark: SparkSession | None = None):
        self._args = args
        self._given_session = spark

    def ingest(self) -> None:
        """Land the provider's answers in Bronze."""
        ingest.ingest(self._responses, self._funds, self._lake.bronze, self._run_dates)

    def clean(self) -> None:
        """Clean landed runs into Silver."""
        silver.promote_to_silver(self._lake.bronze, self._lake.silver, self._run_dates)

    def quarantine(self) -> None:
        """Store the rows of landed runs that cleaning rejects."""
        silver.quarantine_rejects(
            self._lake.bronze.read(self._run_dates), self._lake.quarantine
        )

    def gold(self) -> None:
        """Rebuild Gold and the serving table from all of Silver."""
        gold.rebuild_gold(
            self._lake.silver.read(),
            self._args.date,
            self._lake.gold,
            self._lake.serving,
        )

    def update(self) -> None:
        """Merge only what the given runs change into Gold and the serving table."""
        lake = self._lake
        gold.update_gold(
            lake.silver.read(),
            self._args.date,
            lake.gold,
            lake.serving,
            self._previous_run,
        )

    def run(self) -> None:
        """Ingest, clean and rebuild Gold, or merge into it: the daily run, or with --since a backfill."""
        job = upserts.run_upserting if self._args.upsert else runs.backfill
        job(
            self._lake,
            self._responses,
            self._funds,
            self._run_dates[0],
            self._args.date,
        )

    def catch_up(self) -> None:
        """Promote landed runs that never reached Silver, then rebuild Gold."""
        runs.catch_up(self._lake, self._args.stop_after)

    def serve(self) -> None:
        """Load the declared serving table, with --since only from the given runs, and add hand-entered rows."""
        history = self._lake.silver.read()
        table = self._lake.declared_serving
        if self._args.since:
            serving.upsert_serving(history, self._args.date, table, self._previous_run)
        elif self._args.upsert:
            serving.upsert_serving(history, self._args.date, table)
        else:
            serving.refresh_serving(history, self._args.date, table)
        if self._args.entries:
            serving.insert_entries(
                self._read(self._args.entries, schemas.MANUAL_ENTRIES), table
            )

    def dashboard(self) -> None:
        """Write the data of all charts from stored Gold."""
        refresh_dashboard(
            self._lake.gold, self._args.date, self._lake.charts_folder
        ).show(truncate=False)

    def chart(self) -> None:
        """Read one chart from the serving table, for some tickers and dates or for all."""
        args = self._args
        self._deliver(
            read_chart(
                self._lake.serving.read,
                args.name,
                args.date,
                args.tickers,
                args.start,
                args.end,
            )
        )

    def reconcile(self) -> None:
        """Compare Gold with the declared serving table, count the keys by status, and list those that disagree."""
        table = self._lake.serving if self._args.mirror else self._lake.declared_serving
        compared = serving_drift.reconcile_by_key(self._lake.gold.read(), table.read())
        print(
            *(
                f"{status}: {keys}"
                for status, keys in serving_drift.count_statuses(compared).items()
            ),
            sep=", ",
        )
        self._deliver(serving_drift.filter_mismatches(compared))

    def compact(self) -> None:
        """Refile the Silver history by bar date, with one row per bar."""
        silver.compact(self._lake.silver.read(), self._lake.compacted)

    def stream(self) -> None:
        """Keep one of the live tables current from arriving files."""
        start, schema = _STREAMS[self._args.table]
        if self._args.inbox:
            arriving = self._spark.readStream.schema(schema).parquet(self._args.inbox)
        elif schema is schemas.BRONZE:
            arriving = self._lake.bronze.read_stream()
        else:
            raise SystemExit(f"The {self._args.table} stream needs --inbox.")
        live = LiveTables(
            self._spark,
            self._lake.live_folder,
            self._args.every,
            self._args.ticker_buckets,
        )
        start(live, arriving).awaitTermination()

    def query(self) -> None:
        """Run a query on a folder of input tables."""
        self._deliver(QUERIES[self._args.name](self._spark, self._args.data))

    def queries(self) -> None:
        """List the queries, or describe one of them."""
        if self._args.name:
            print(inspect.getdoc(QUERIES[self._args.name]))
            return
        for name, query in QUERIES.items():
            print(f"{name:26}{query.__doc__.splitlines()[0]}")

    def sql(self) -> None:
        """Run a Spark SQL statement on the tables of a lake."""
        # Opening a table lists its files, so only those that the statement mentions are opened.
        self._lake.create_views(
            *(name for name in TABLES if name in self._args.statement.lower())
        )
        self._deliver(self._spark.sql(self._args.statement))

    def _deliver(self, result: DataFrame) -> None:
        if self._args.output:
            result.write.parquet(self._args.output)
        else:
            result.show(truncate=False)

    @cached_property
    def _spark(self) -> SparkSession:
        return self._given_session or build_session()

    @cached_property
    def _lake(self) -> Lake:
        monthly = by_month(ticker_buckets=self._args.ticker_buckets)
        layout = (
            {"bronze_by_ticker": False, "gold_layout": monthly}
            if self._args.large_universe
            else {}
        )
        places = {
            "elsewhere": dict(self._args.folder),
            "serving_name": self._args.serving_table,
        }
        return Lake.at(
            self._spark, self._args.lake, serving_layout=monthly, **places, **layout
        )

    @property
    def _previous_run(self) -> date:
        return self._run_dates[0] - timedelta(1)

    @property
    def _run_dates(self) -> list[date]:
        return runs.date_range(self._args.since or self._args.date, self._args.date)

    @property
    def _responses(self) -> DataFrame:
        if self._args.files:
            return read_dropped_files(self._spark, self._args.files)
        return self._read(self._args.responses, schemas.RESPONSES)

    @property
    def _funds(self) -> DataFrame:
        return (
            self._read(self._args.funds, schemas.FUNDS)
            if self._args.funds
            else sector_funds(self._spark)
        )

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)


def _shared_options() -> list[argparse.ArgumentParser]:
    """Four sets of options, each including the one before: a lake, a date, a range of dates, a feed."""
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument(
        "--lake", required=True, help="path or URI of the lake's root folder"
    )
    lake.add_argument(
        "--large-universe",
        action="store_true",
        help="file Bronze and Gold by date, not by ticker",
    )
    lake.add_argument(
        "--ticker-buckets",
        type=int,
        default=1,
        help="split each month's folder by ticker; %(default)s",
    )
    lake.add_argument(
        "--serving-table",
        default=SERVING_NAME,
        help="name of the serving table; %(default)s",
    )
    lake.add_argument(
        "--folder",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help=f"keep one of these folders outside the lake's root: {', '.join(FOLDERS)}",
    )

    dated = argparse.ArgumentParser(add_help=False, parents=[lake])
    yesterday = datetime.now(UTC).date() - timedelta(1)
    dated.add_argument(
        "--date",
        type=date.fromisoformat,
        default=yesterday,
        help="run date; yesterday in UTC",
    )

    ranged = argparse.ArgumentParser(add_help=False, parents=[dated])
    ranged.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first run date of a range that ends on --date",
    )

    fed = argparse.ArgumentParser(add_help=False, parents=[ranged])
    source = fed.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", help="Parquet table of provider responses")
    source.add_argument(
        "--files", help="folder of CSV files filed as ticker=/year=/month=/day="
    )
    fed.add_argument(
        "--funds",
        help="Parquet table of tracked funds; by default the eleven sector funds",
    )
    return [lake, dated, ranged, fed]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barmill", description="Spark jobs for daily price-and-volume bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    lake, dated, ranged, fed = _shared_options()
    add(Commands.run, fed).add_argument(
        "--upsert", action="store_true", help="write only what the runs change"
    )
    add(Commands.ingest, fed)
    add(Commands.clean, ranged)
    add(Commands.quarantine, ranged)
    add(Commands.gold, dated)
    add(Commands.update, ranged)
    add(Commands.dashboard, dated)
    add(Commands.compact, lake)
    add(Commands.catch_up, lake).add_argument(
        "--stop-after", type=int, help="promote at most this many runs"
    )

    serve = add(Commands.serve, ranged)
    serve.add_argument(
        "--upsert", action="store_true", help="write only new and changed rows"
    )
    serve.add_argument("--entries", help="Parquet table of hand-entered rows")

    stream = add(Commands.stream, lake)
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--inbox",
        help="folder in which Parquet files arrive; for raw rows by default Bronze",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    add(Commands.sql, lake, shown).add_argument(
        "statement", help=f"SQL over the views {', '.join(TABLES)}"
    )

    chart = add(Commands.chart, dated, shown)
    chart.add_argument("name", choices=CHARTS)
    chart.add_argument("--tickers", nargs="+", help="show only these")
    chart.add_argument(
        "--start", type=date.fromisoformat, help="show nothing before this date"
    )
    chart.add_argument(
        "--end", type=date.fromisoformat, help="show nothing after this date"
    )

    reconcile = add(Commands.reconcile, lake, shown)
    reconcile.add_argument(
        "--mirror",
        action="store_true",
        help="compare the table that mirrors Gold instead",
    )

    add(Commands.queries).add_argument(
        "name", nargs="?", choices=QUERIES, metavar="NAME"
    )
    query = add(Commands.query, shown)
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one of those that the command 'queries' lists",
    )
    query.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per input table"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, in ``spark`` or else in a session of its own."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barmill").setLevel(logging.INFO)
    args.command(Commands(args, spark))
