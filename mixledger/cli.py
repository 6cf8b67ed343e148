"""Run one of the jobs, streams or queries."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.jobs.catch_up import catch_up
from mixledger.jobs.fetch import land_responses
from mixledger.jobs.load import load_records
from mixledger.jobs.plain_files import load_csv_folder, load_json_folder
from mixledger.jobs.process import compute_extract_stats, write_extracts
from mixledger.jobs.refresh import (
    STAGES,
    load_extracts,
    refresh,
    replay_day,
    run_pipeline,
)
from mixledger.jobs.retention import (
    count_archived_rows,
    archive_stale,
    restore_reactivated,
)
from mixledger.jobs.transform import Build, build_and_test, register_reports
from mixledger.queries.listing import all_queries
from mixledger.schemas import STORED_TABLES
from mixledger.session import build_session
from mixledger.sources.archive import JSON_LINES
from mixledger.sources.csv_files import read_lookup_csv
from mixledger.sources.dataset import Dataset
from mixledger.sources.versioned import PARQUET, list_superseded_paths
from mixledger.sources.warehouse import Warehouse
from mixledger.streaming.catalog import CurrentGenreShare, NewTracks, PopularityJumps
from mixledger.streaming.loads import ExtractLoad, SnapshotIngest
from mixledger.streaming.responses import PageAssembly, ResponseHealth

STREAMING_JOBS = {
    job.name: job
    for job in (
        SnapshotIngest,
        ExtractLoad,
        PageAssembly,
        ResponseHealth,
        NewTracks,
        PopularityJumps,
        CurrentGenreShare,
    )
}
LANDING_FORMATS = {"json": JSON_LINES, "parquet": PARQUET}
MAX_DISPLAY_ROWS = 50


class Commands:
    """One method per command. Each returns the rows to show, if any."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self._spark = spark
        self._options = options

    @cached_property
    def _data(self) -> Dataset:
        return Dataset(self._spark, self._options.data)

    @cached_property
    def _warehouse(self) -> Warehouse:
        compression = "gzip" if self._options.gzip else "none"
        return Warehouse(self._spark, self._options.warehouse, self._data, compression)

    def fetch(self) -> DataFrame:
        """Land complete runs as JSON documents and show the runs that are not complete."""
        return land_responses(self._data["api_responses"], self._warehouse).filter(
            ~F.col("landed")
        )

    def process(self) -> DataFrame:
        """Flatten archived documents into CSV extracts."""
        write_extracts(self._warehouse, self._options.days)
        return compute_extract_stats(self._warehouse, self._options.days)

    def load(self) -> None:
        """Merge the warehouse's CSV extracts into the stored tables."""
        load_extracts(self._warehouse, self._options.days, self._options.strict)

    def transform(self) -> DataFrame:
        """Rebuild models and reports and show the checks that failed."""
        return self._finish(build_and_test(self._lookup(), self._warehouse))

    def chain(self) -> DataFrame:
        """Run fetch, process, load and transform in order."""
        responses = self._data["api_responses"]
        start = self._options.start_at
        return self._finish(
            run_pipeline(responses, self._lookup(), self._warehouse, start)
        )

    def refresh(self) -> DataFrame:
        """Load waiting snapshots, then transform."""
        return self._finish(
            refresh(self._data["snapshots"], self._lookup(), self._warehouse)
        )

    def replay(self) -> None:
        """Load the snapshots of past days again."""
        for day in self._options.days:
            replay_day(self._data["snapshots"], self._warehouse, day)

    def load_records(self) -> DataFrame:
        """Check and merge raw CSV records and show control totals."""
        return load_records(
            self._data["extract_lines"], self._warehouse, self._options.strict
        )

    def load_csv(self) -> DataFrame:
        """Check and merge a folder of <table>_<day>.csv files and show control totals."""
        options = self._options
        return load_csv_folder(
            options.files, self._warehouse, options.days, options.strict
        )

    def load_json(self) -> None:
        """Flatten and merge a folder of dated raw playlist and artist documents."""
        options = self._options
        load_json_folder(options.files, self._warehouse, options.days, options.strict)

    def archive(self) -> DataFrame:
        """Move long unseen playlists, tracks and artists to the archive."""
        archive_stale(self._warehouse, self._options.unseen_days)
        return (
            count_archived_rows(self._warehouse)
            .groupBy("table_name")
            .sum("rows_archived")
        )

    def restore(self) -> None:
        """Bring archived playlists, tracks and artists back that are in use again."""
        restore_reactivated(self._warehouse)

    def compact(self) -> None:
        """Absorb the rows that streams and catch-up have appended to the stored tables."""
        for name in STORED_TABLES:
            self._warehouse.table(name).compact()

    def catch_up(self) -> None:
        """Load the days of raw CSV records that each table lacks."""
        left = catch_up(
            self._data["extract_lines"], self._warehouse, self._options.max_merges
        )
        print(f"{left} merges left to do")

    def watch(self) -> None:
        """Run a streaming job on a landing folder."""
        job = STREAMING_JOBS[self._options.job](self._warehouse)
        stream = job.watch(self._options.landing, LANDING_FORMATS[self._options.format])
        job.start(stream, self._options.every).awaitTermination()

    def superseded(self) -> None:
        """Print the folders that newer versions have replaced."""
        for path in list_superseded_paths(self._spark, self._options.warehouse):
            print(path)

    def query(self) -> DataFrame | None:
        """Show a ready-made query's first rows, or save all of them as Parquet."""
        rows = all_queries()[self._options.name](self._spark, self._options.data)
        if not self._options.output:
            return rows
        rows.write.parquet(self._options.output)
        return None

    def _lookup(self) -> DataFrame:
        path = self._options.lookup_csv
        return (
            read_lookup_csv(self._spark, path)
            if path
            else self._data["genre_categories"]
        )

    def _finish(self, build: Build) -> DataFrame:
        if self._options.database:
            register_reports(self._warehouse, self._options.database)
        return build.checks.filter(~F.col("passed"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="mixledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[Commands], DataFrame | None]) -> ArgumentParser:
        sub = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        sub.set_defaults(run=run)
        if run is not Commands.superseded:
            sub.add_argument("--data", required=True, help="the folder of input tables")
        if run is not Commands.query:
            sub.add_argument(
                "--warehouse", required=True, help="the folder that jobs write to"
            )
            sub.add_argument(
                "--gzip", action="store_true", help="compress documents and extracts"
            )
        if run in (Commands.process, Commands.load, Commands.replay):
            sub.add_argument(
                "--days", required=True, nargs="+", type=date.fromisoformat
            )
        if run in (Commands.load_csv, Commands.load_json):
            sub.add_argument("--files", required=True, help="the folder of dated files")
            sub.add_argument(
                "--days", nargs="+", type=date.fromisoformat, help="default: all"
            )
        if run in (
            Commands.load,
            Commands.load_records,
            Commands.load_csv,
            Commands.load_json,
        ):
            sub.add_argument(
                "--strict", action="store_true", help="fail on any rejected record"
            )
        if run in (Commands.transform, Commands.chain, Commands.refresh):
            sub.add_argument(
                "--lookup-csv", help="read the genre lookup from this CRLF CSV file"
            )
            sub.add_argument(
                "--database", help="also create the report views in this database"
            )
        return sub

    command(Commands.fetch)
    command(Commands.process)
    command(Commands.load)
    command(Commands.transform)
    command(Commands.chain).add_argument(
        "--start-at", choices=STAGES, default=STAGES[0]
    )
    command(Commands.refresh)
    command(Commands.replay)
    command(Commands.load_records)
    command(Commands.load_csv)
    command(Commands.load_json)
    command(Commands.catch_up).add_argument("--max-merges", type=int)
    command(Commands.archive).add_argument("--unseen-days", type=int, default=180)
    command(Commands.restore)
    command(Commands.compact)
    command(Commands.superseded)

    watch = command(Commands.watch)
    watch.add_argument("job", choices=STREAMING_JOBS)
    watch.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    watch.add_argument("--format", choices=LANDING_FORMATS, default="json")
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = command(Commands.query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--output", help="a new folder for the result")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    rows = options.run(Commands(spark, options))
    if rows is not None:
        rows.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
