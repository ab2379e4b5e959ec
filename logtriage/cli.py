"""Command-line interface: ``python -m logtriage COMMAND ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from logtriage.distributed.checkpoints import RUN_PREFIX
from logtriage.formats import RELAXED, STRICT, Conventions
from logtriage.jobs.archive import LogArchive
from logtriage.jobs.incremental import StoredReport
from logtriage.jobs.ingest import ingest_container_logs, ingest_rm_events
from logtriage.jobs.report import (
    parse_application_number,
    write_archived_report,
    write_text_report,
)
from logtriage.operators.report import report_table
from logtriage.plans.catalog import named_queries
from logtriage.session import create_session_builder
from logtriage.sources.batches import superseded_folders
from logtriage.sources.chunks import CHUNK_BYTES, read_container_chunks
from logtriage.sources.files import Folder
from logtriage.sources.sinks import (
    recover_interrupted_swaps,
    unpublished_folders,
    write_table,
)
from logtriage.sources.tables import stream_table
from logtriage.sources.text_logs import read_container_records, read_rm_log
from logtriage.streaming.alerts import LiveBursts, LiveOverdueAttempts
from logtriage.streaming.registers import LiveEvents, LiveExceptions
from logtriage.streaming.reports import LiveDiagnoses, LiveFailedAttempts, LiveReport
from logtriage.streaming.windows import LiveFailureWindows

LIVE_TABLES = {
    "events": LiveEvents,
    "exceptions": LiveExceptions,
    "failure-windows": LiveFailureWindows,
    "failed-attempts": LiveFailedAttempts,
    "diagnoses": LiveDiagnoses,
    "report": LiveReport,
    "bursts": LiveBursts,
    "overdue-attempts": LiveOverdueAttempts,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _report(arguments: argparse.Namespace) -> None:
    """Write the text report that explains every failed attempt in a range of applications."""
    log_paths = (arguments.rm_log, arguments.container_logs)
    app_range = (arguments.first_app, arguments.last_app)
    chunk_bytes = CHUNK_BYTES if arguments.huge_logs else None
    write_text_report(
        _spark(),
        *log_paths,
        *app_range,
        arguments.output_dir,
        _get_conventions(arguments),
        chunk_bytes,
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Add one load of raw log files to an archive that is clustered by application."""
    read_logs = (
        partial(read_container_chunks, keep_rejects=True)
        if arguments.huge_logs
        else read_container_records
    )
    logs = read_logs(_spark(), arguments.container_logs)
    archive = LogArchive(_spark(), arguments.output_dir)
    ingest_rm_events(
        _spark(), arguments.rm_log, arguments.output_dir, arguments.load_no
    )
    if arguments.huge_logs:
        archive.store_chunks(logs, arguments.load_no)
    else:
        ingest_container_logs(logs, arguments.output_dir, load_no=arguments.load_no)
    if arguments.index:
        archive.update_index()


def _explain(arguments: argparse.Namespace) -> None:
    """Write the text report for a range of applications from an archive, reading only that range's files."""
    app_range = arguments.first_app, arguments.last_app
    write_archived_report(
        _spark(),
        arguments.archive_dir,
        *app_range,
        arguments.output_dir,
        _get_conventions(arguments),
    )


def _search(arguments: argparse.Namespace) -> None:
    """Search each archived container log and write the first line, if any, that fully matches a pattern."""
    results = LogArchive(_spark(), arguments.archive_dir).search(arguments.pattern)
    write_table(results.filter("line_no IS NOT NULL"), arguments.output_dir, "matches")


def _failures(arguments: argparse.Namespace) -> None:
    """Write all failed attempts in an archive's history. Only events from new loads are shuffled."""
    attempts = LogArchive(_spark(), arguments.archive_dir).failed_attempts()
    write_table(report_table(attempts), arguments.output_dir, "failed_attempts")


def _load(arguments: argparse.Namespace) -> None:
    """Incrementally update a stored report with one load of raw log files."""
    lines = read_rm_log(_spark(), arguments.rm_log)
    records = read_container_records(_spark(), arguments.container_logs)
    StoredReport(_spark(), arguments.output_dir).apply_load(
        arguments.load_no, lines, records
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a named query over a data folder and store its result as Parquet."""
    query = named_queries()[arguments.name]
    options = _parse_query_options(query, arguments.set)
    write_table(
        query(_spark(), arguments.data_dir, **options),
        arguments.output_dir,
        arguments.name,
    )


def _queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _follow(arguments: argparse.Namespace) -> None:
    """Stream new Parquet files from INBOX/rm_log and INBOX/container_records into a live table."""
    table = LIVE_TABLES[arguments.table](_spark(), arguments.output_dir)
    batch_bytes = arguments.batch_gb * 1024**3
    streams = [
        stream_table(_spark(), f"{arguments.inbox}/{name}", name, batch_bytes)
        for name in table.inputs
    ]
    if arguments.once:
        table.catch_up(*streams)
    else:
        table.start(*streams, interval=arguments.interval)
        _spark().streams.awaitAnyTermination()


def _superseded(arguments: argparse.Namespace) -> None:
    """List obsolete folders left by the results, stored tables and live tables in an output folder."""
    for list_folders in (superseded_folders, unpublished_folders):
        for path in list_folders(_spark(), arguments.output_dir):
            print(path)


def _recover(arguments: argparse.Namespace) -> None:
    """Publish and list fully written results from runs that were killed while replacing previous output."""
    for path in recover_interrupted_swaps(_spark(), arguments.output_dir):
        print(path)


def _work_folders(arguments: argparse.Namespace) -> None:
    """List each run's work folder under a shared folder, oldest first. Folders of finished runs can be deleted."""
    shared_dir = Folder(_spark(), arguments.shared_dir)
    for name in shared_dir.glob(f"{RUN_PREFIX}*"):
        print(shared_dir / name)


def _get_conventions(arguments: argparse.Namespace) -> Conventions:
    return RELAXED if arguments.relaxed else STRICT


def _parse_query_options(
    query: Callable, assignments: Sequence[str]
) -> dict[str, int | str]:
    """Parse ``NAME=VALUE`` strings into keyword arguments for a query's optional integer and string parameters."""
    types = {
        name: int if parameter.annotation is int else str
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in (int, str, str | None)
    }
    try:
        return {
            name: types[name](value)
            for name, value in (assignment.split("=", 1) for assignment in assignments)
        }
    except (KeyError, ValueError) as error:
        valid_options = ", ".join(
            f"{name}=<{option_type.__name__}>" for name, option_type in types.items()
        )
        raise SystemExit(
            f"{query.__name__} takes {valid_options or 'no options'}."
        ) from error


def _application_number(text: str) -> int:
    try:
        return parse_application_number(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or create_session_builder().getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logtriage", description="Explain why Spark applications failed on YARN."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_cmd(name, handler, reads_raw_logs=False) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if reads_raw_logs:
            subparser.add_argument(
                "rm_log", help="ResourceManager log: a file, a folder or a glob"
            )
            subparser.add_argument(
                "container_logs",
                help="aggregated container logs: a file, a folder or a glob",
            )
        return subparser

    report = add_cmd("report", _report, reads_raw_logs=True)

    explain = add_cmd("explain", _explain)
    search = add_cmd("search", _search)
    failures = add_cmd("failures", _failures)
    for archive_cmd in (explain, search, failures):
        archive_cmd.add_argument("archive_dir", help="the output folder of ingest")
    search.add_argument("pattern", help="a Java regular expression for a whole line")

    for range_cmd in (report, explain):
        range_cmd.add_argument(
            "first_app",
            type=_application_number,
            help="first application number, included",
        )
        range_cmd.add_argument(
            "last_app",
            type=_application_number,
            help="last application number, included",
        )
        range_cmd.add_argument(
            "--relaxed",
            action="store_true",
            help="accept one-word names, packages and new closures",
        )

    ingest = add_cmd("ingest", _ingest, reads_raw_logs=True)
    ingest.add_argument(
        "--load-no",
        type=int,
        default=0,
        help="number of this load; a rerun replaces that load",
    )
    ingest.add_argument(
        "--index",
        action="store_true",
        help="also index the container logs for searching",
    )

    for log_cmd in (report, ingest):
        log_cmd.add_argument(
            "--huge-logs",
            action="store_true",
            help="read container logs in chunks, not one to a row",
        )

    load = add_cmd("load", _load, reads_raw_logs=True)
    load.add_argument(
        "load_no", type=int, help="number of this load; a finished load is skipped"
    )

    query = add_cmd("query", _query)
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument("data_dir")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )

    follow = add_cmd("follow", _follow)
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument("inbox")
    follow.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )
    follow.add_argument("--interval", default="1 minute", help="time between batches")
    follow.add_argument(
        "--batch-gb",
        type=int,
        default=16,
        help="split a backlog into batches of this size",
    )

    superseded = add_cmd("superseded", _superseded)
    recover = add_cmd("recover", _recover)
    for output_cmd in (
        report,
        explain,
        search,
        failures,
        ingest,
        load,
        query,
        follow,
        superseded,
        recover,
    ):
        output_cmd.add_argument("output_dir")
    add_cmd("work-folders", _work_folders).add_argument(
        "shared_dir", help="the folder in spark.checkpoint.dir"
    )
    add_cmd("queries", _queries)
    return parser
