"""Mirror a relational database into Spark tables and look after the mirror.

Reports go to standard output as one JSON object per line. The exit status is 1 if a job is refused
or fails, or if a verification finds a difference.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tablemirror.errors import ConfigurationError, MirrorError
from tablemirror.jobs import dry_run
from tablemirror.jobs import mirror as jobs
from tablemirror.jobs.report import MirrorRunFailed
from tablemirror.jobs.verify import EQUAL, verify_mirror
from tablemirror.lab.index import discover_batch_jobs, accepts_mirror
from tablemirror.lab.streams import JOURNAL_SCHEMA, STREAMS, start_journal_stream
from tablemirror.session import build_session
from tablemirror.sources import credentials
from tablemirror.sources.jdbc import Connection, JdbcSource
from tablemirror.streaming.landing import read_landing
from tablemirror.tables import compaction
from tablemirror.tables.database import Mirror
from tablemirror.tables.versions import FORMATS

MODES = {
    "snapshot": jobs.mirror_schema,
    "rebuild": jobs.mirror_rebuild,
    "incremental": jobs.mirror_incremental,
    "plan": jobs.mirror_apply_plan,
    "consistent": jobs.mirror_consistent,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablemirror").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except MirrorError as error:
        if isinstance(error, MirrorRunFailed):
            _print_json_lines(map(asdict, error.outcomes))
        print(f"error: {error}", file=sys.stderr)
        return 1


def mirror(arguments: argparse.Namespace) -> None:
    """Copy the source's base tables into the mirror."""
    if arguments.key and arguments.mode not in ("incremental", "plan"):
        raise ConfigurationError(
            "--key applies only to --mode incremental and --mode plan"
        )
    keys = {
        table: list(filter(None, names.split(","))) for table, names in arguments.key
    }
    options = jobs.RunOptions(
        arguments.schema,
        arguments.tables_at_once,
        arguments.resume,
        arguments.format,
        arguments.follow_schema,
    )
    extra = {"keys": keys} if keys else {}
    source = _build_source(arguments)
    target = _build_mirror(arguments)
    _print_report(MODES[arguments.mode](source, target, options, **extra))
    dry_run.save_column_catalog(source, target, arguments.schema)


def worklist(arguments: argparse.Namespace) -> None:
    """List the tables that a run would copy, and their names in the mirror."""
    items = jobs.discover(_build_source(arguments), arguments.schema)
    _print_json_lines(
        {"full_name": item.full_name, "table_name": item.target} for item in items
    )


def plan(arguments: argparse.Namespace) -> None:
    """Show what each table needs since the last run, without changing anything."""
    source = _build_source(arguments)
    target = _build_mirror(arguments)
    _print_report(dry_run.plan_next_run(source, target, arguments.schema))


def drift(arguments: argparse.Namespace) -> None:
    """List the columns added, removed or retyped at the source since the last run."""
    source = _build_source(arguments)
    target = _build_mirror(arguments)
    _print_report(dry_run.detect_drift_since_last_run(source, target, arguments.schema))


def verify(arguments: argparse.Namespace) -> int:
    """Compare every table of the mirror with the source by checksum."""
    options = jobs.RunOptions(arguments.schema, arguments.tables_at_once)
    report = verify_mirror(_build_source(arguments), _build_mirror(arguments), options)
    _print_report(report)
    return int(not report.filter(report.verdict != EQUAL).isEmpty())


def rollback(arguments: argparse.Namespace) -> None:
    """Put a table back to its previous version."""
    _build_mirror(arguments).table(arguments.table).rollback()


def compact(arguments: argparse.Namespace) -> None:
    """Divide a table's grown last range, combine its small files, and report on the files."""
    table = _build_mirror(arguments).table(arguments.table)
    compaction.split_last_range(table)
    _print_json_lines([asdict(compaction.compact(table, arguments.target_bytes))])


def expire(arguments: argparse.Namespace) -> None:
    """Forget old table versions, and list the folders that may then be cleared."""
    _print_json_lines(
        {"unused": folder}
        for folder in _build_mirror(arguments).expire_versions(arguments.keep)
    )


def lab(arguments: argparse.Namespace) -> None:
    """Run a job on a Parquet export of the laboratory database, or list the jobs."""
    known = discover_batch_jobs()
    if arguments.job is None:
        _print_json_lines(
            {"job": name, "purpose": job.__doc__.splitlines()[0]}
            for name, job in known.items()
        )
        return
    if arguments.data_dir is None:
        raise ConfigurationError("a job needs --data-dir")
    job = known[arguments.job]
    if arguments.mirror is None:
        result = job(_get_or_create_session(metastore=False), arguments.data_dir)
    elif accepts_mirror(job):
        result = job(
            _get_or_create_session(), arguments.data_dir, _build_mirror(arguments)
        )
    else:
        raise ConfigurationError(
            f"{arguments.job} maintains no table and takes no --mirror"
        )
    if arguments.output is None:
        result.show()
    else:
        result.write.parquet(arguments.output)


def stream(arguments: argparse.Namespace) -> None:
    """Load the laboratory's files that have landed since this stream last ran."""
    load, schema = STREAMS[arguments.load]
    load(
        read_landing(_get_or_create_session(), arguments.landing, schema),
        _build_mirror(arguments),
    ).awaitTermination()


def replicate(arguments: argparse.Namespace) -> None:
    """Apply the laboratory's journal entries that have landed since this last ran."""
    entries = read_landing(_get_or_create_session(), arguments.landing, JOURNAL_SCHEMA)
    transactions = _get_or_create_session().read.parquet(arguments.transactions)
    start_journal_stream(
        entries, _build_mirror(arguments), transactions
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablemirror", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *groups: Callable) -> argparse.ArgumentParser:
        purpose = command.__doc__
        sub = commands.add_parser(command.__name__, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        for add_group in groups:
            add_group(sub)
        return sub

    sub = add(mirror, _source_arguments, _mirror_arguments)
    sub.add_argument(
        "--mode",
        choices=MODES,
        default="snapshot",
        help="snapshot replaces each table; rebuild also drops those the source has lost; "
        "incremental merges tables that have a key; plan creates, replaces, merges, refreshes or "
        "drops each as it needs; consistent copies all as of one moment",
    )
    sub.add_argument(
        "--format", choices=FORMATS, help="format of the tables that are copied whole"
    )
    sub.add_argument(
        "--follow-schema",
        action="store_true",
        help="in an incremental run, replace the tables whose columns have changed",
    )
    sub.add_argument(
        "--resume", action="store_true", help="skip what a stopped run finished"
    )
    _add_key_value_argument(
        sub, "--key", "TABLE=COLUMN,...", "merge key of a table, instead of id"
    )
    add(worklist, _source_arguments)
    for comparison in (plan, drift, verify):
        add(comparison, _source_arguments, _mirror_arguments)
    add(rollback, _mirror_arguments).add_argument("table")
    sub = add(compact, _mirror_arguments)
    sub.add_argument("table")
    sub.add_argument("--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES)
    add(expire, _mirror_arguments).add_argument(
        "--keep",
        type=int,
        default=2,
        help="versions to keep per table (default: %(default)s)",
    )
    sub = add(lab)
    sub.add_argument("job", nargs="?", choices=discover_batch_jobs(), metavar="JOB")
    sub.add_argument("--data-dir", help="the folder of the export")
    sub.add_argument(
        "--output", help="a new folder for the result, instead of a preview"
    )
    _mirror_arguments(sub, required=False)
    sub = add(stream, _mirror_arguments)
    sub.add_argument("load", choices=STREAMS)
    sub.add_argument(
        "--landing", required=True, help="the folder in which the files land"
    )
    sub = add(replicate, _mirror_arguments)
    sub.add_argument(
        "--landing", required=True, help="the folder in which the entries land"
    )
    sub.add_argument(
        "--transactions", required=True, help="the Parquet table of the transactions"
    )
    return parser


def _source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--url", required=True, help="JDBC URL of the source, without credentials"
    )
    login = parser.add_mutually_exclusive_group()
    login.add_argument(
        "--login-env", metavar="PREFIX", help="use PREFIX_USER and PREFIX_PASSWORD"
    )
    login.add_argument(
        "--login-folder", metavar="FOLDER", help="use its files user and password"
    )
    _add_key_value_argument(
        parser, "--option", "NAME=VALUE", "further option of Spark's JDBC reader"
    )
    parser.add_argument(
        "--lock-tables",
        action="store_true",
        help="keep writers out of a table while it is copied, to read it in ranges without a key",
    )
    for flag, default, meaning in (
        (
            "--schema",
            jobs.RunOptions.schema_like,
            "LIKE pattern of the schemas to mirror",
        ),
        (
            "--tables-at-once",
            jobs.RunOptions.tables_at_once,
            "tables read side by side",
        ),
        ("--max-connections", Connection.max_connections, "connections per table"),
        ("--rows-per-range", Connection.rows_per_range, "rows read by one statement"),
    ):
        described = f"{meaning} (default: %(default)s)"
        parser.add_argument(flag, type=type(default), default=default, help=described)


def _mirror_arguments(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--mirror", required=required, help="name of the mirror's Spark database"
    )
    parser.add_argument(
        "--warehouse", help="folder for a new mirror, instead of Spark's warehouse"
    )


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, form: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=form, help=meaning
    )


def _get_or_create_session(metastore: bool = True) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(metastore=metastore)


def _build_source(arguments: argparse.Namespace) -> JdbcSource:
    login = None
    if arguments.login_env:
        login = credentials.from_environment(arguments.login_env)
    elif arguments.login_folder:
        login = credentials.from_folder(arguments.login_folder)
    connection = Connection(
        arguments.url,
        login,
        max_connections=arguments.max_connections,
        rows_per_range=arguments.rows_per_range,
        options=dict(arguments.option),
        lock_tables=arguments.lock_tables,
    )
    return JdbcSource(_get_or_create_session(), connection)


def _build_mirror(arguments: argparse.Namespace) -> Mirror:
    return Mirror(_get_or_create_session(), arguments.mirror, arguments.warehouse)


def _print_report(report: DataFrame) -> None:
    _print_json_lines(line.asDict() for line in report.toLocalIterator())


def _print_json_lines(lines: Iterable[Mapping]) -> None:
    for line in lines:
        print(json.dumps(line))
