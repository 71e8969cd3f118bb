"""Command-line interface. See `python -m civiclake --help`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from civiclake.jobs import find_jobs
from civiclake.loads.exports import EXPORTED_TABLES, import_csv
from civiclake.loads.landing import land
from civiclake.loads.large import LAYOUTS, load_large_file
from civiclake.operators.constraints import ConstraintViolation
from civiclake.quality.catalogue import WAREHOUSE_RULES
from civiclake.quality.checks import quality_report
from civiclake.quality.rules import QualityError, raise_on_errors, report
from civiclake.scratch import job_scratch, materialize
from civiclake.session import build_session
from civiclake.sources.inputs import Inputs
from civiclake.sources.large_files import LargeFile, RecordTooLong
from civiclake.streaming.amendments import follow_amendments
from civiclake.streaming.feeds import Feed
from civiclake.streaming.files import follow_files
from civiclake.streaming.monitor import follow_load_log
from civiclake.streaming.votes import follow_votes
from civiclake.streaming.works import follow_works
from civiclake.warehouse.lookups import LOOKUPS, WINDOW, look_up
from civiclake.warehouse.store import Warehouse

PREVIEW_ROWS, PREVIEW_WIDTH = 40, 40

STREAM_STARTERS = {
    "arquivos": follow_files,
    "emendas": follow_amendments,
    "obras": follow_works,
    "votacao": follow_votes,
    "controle_carga": follow_load_log,
}


class UsageError(Exception):
    """Raised when the command-line arguments are invalid for the given job or table."""


def _list(_: argparse.Namespace) -> None:
    for name, job in sorted(find_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    job = _find_job(arguments.job)
    print(inspect.getdoc(job))
    for option in _get_job_options(job).values():
        print(f"  --set {option.name}={json.dumps(option.default, ensure_ascii=False)}")


def _run(arguments: argparse.Namespace) -> None:
    job = _find_job(arguments.job)
    options = dict(_parse_option(job, setting) for setting in arguments.set)
    if arguments.warehouse:
        if "warehouse_dir" not in inspect.signature(job).parameters:
            raise UsageError(
                f"{arguments.job} takes no warehouse; use --output to keep its result"
            )
        options["warehouse_dir"] = arguments.warehouse
    spark = build_session(arguments.master)
    with job_scratch(spark):
        _write_or_show(job(spark, arguments.data, **options), arguments.output)


def _check(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    if arguments.data:
        report_df = materialize(quality_report(spark, arguments.data))
    else:
        report_df = materialize(
            report(Warehouse(spark, arguments.warehouse), WAREHOUSE_RULES)
        )
    report_df.orderBy(*report_df.columns).show(len(WAREHOUSE_RULES), truncate=False)
    raise_on_errors(report_df)


def _land(arguments: argparse.Namespace) -> None:
    land_args = (
        arguments.source_id,
        arguments.layout,
        arguments.encoding,
        arguments.force,
    )
    print(
        f"Files landed: {land(build_session(arguments.master), arguments.folder, arguments.data, *land_args)}"
    )


def _import(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(arguments.master), arguments.warehouse)
    run = import_csv(
        warehouse,
        arguments.table,
        arguments.files,
        arguments.encoding,
        arguments.multiline,
    )
    print(
        f"Records: {run.registros_brutos} read, {run.registros_inseridos} new, {run.registros_erros} quarantined"
    )


def _load(arguments: argparse.Namespace) -> None:
    if not arguments.data and arguments.layout not in ("malhas", "obras"):
        raise UsageError(
            f"Records of {arguments.layout} are checked against the source tables; name them with --data"
        )
    spark = build_session(arguments.master)
    warehouse = Warehouse(spark, arguments.warehouse)
    file = LargeFile.at(spark, arguments.file, arguments.encoding)
    with job_scratch(spark):
        run, *_ = load_large_file(
            warehouse,
            Inputs(spark, arguments.data),
            file,
            arguments.layout,
            arguments.source_id,
        )
    print(
        f"{run.status}: {run.registros_brutos} records read, {run.registros_erros} quarantined"
    )


def _lookup(arguments: argparse.Namespace) -> None:
    parse_key = {WINDOW: float, "partido": str, "tipo": str}.get(arguments.by, int)
    warehouse = Warehouse(build_session(arguments.master), arguments.warehouse)
    for table, df in look_up(
        warehouse, arguments.by, list(map(parse_key, arguments.keys))
    ).items():
        _write_or_show(df, arguments.output and f"{arguments.output}/{table}")


def _follow(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(arguments.master), arguments.warehouse)
    feed = Feed(arguments.feed, arguments.interval, arguments.max_files)
    STREAM_STARTERS[arguments.table](warehouse, feed).awaitTermination()


def _show(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(arguments.master), arguments.warehouse)
    if arguments.unused:
        print("\n".join(warehouse.unused_folders()))
    elif arguments.table is None:
        print("\n".join(sorted(warehouse)))
    elif arguments.table in warehouse:
        _write_or_show(warehouse[arguments.table], arguments.output)
    else:
        raise UsageError(f"The warehouse has no table {arguments.table}")


def _sql(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(arguments.master), arguments.warehouse)
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(arguments.query), arguments.output)


def _find_job(name: str) -> Callable:
    jobs = find_jobs()
    if name not in jobs:
        raise UsageError(f"There is no job {name}; `list` shows them all")
    return jobs[name]


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: option
        for name, option in parameters.items()
        if name not in ("spark", "data_dir", "warehouse_dir")
    }


def _parse_option(job: Callable, setting: str) -> tuple[str, object]:
    """Parse a `name=value` setting. The value is decoded as JSON if possible, unless the option's type is `str`."""
    name, _, raw_value = setting.partition("=")
    options = _get_job_options(job)
    if name not in options:
        raise UsageError(
            f"{job.__name__} has no option {name}; it has: {', '.join(options) or 'none'}"
        )
    try:
        return name, (
            raw_value if options[name].annotation is str else json.loads(raw_value)
        )
    except json.JSONDecodeError:
        return name, raw_value


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="civiclake", description="A warehouse for open data on municipalities."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    data_help = "folder of the source tables"
    warehouse_help = "folder of the warehouse"
    output_help = "new folder to write the rows to, as Parquet; without it the first rows are shown"

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", _list, "list the jobs")
    add_command("describe", _describe, "explain a job and its options").add_argument(
        "job"
    )

    run_parser = add_command("run", _run, "run a job")
    run_parser.add_argument("job")
    run_parser.add_argument("--data", required=True, help=data_help)
    run_parser.add_argument(
        "--warehouse",
        help=f"{warehouse_help}; without it, jobs that store tables use a scratch one",
    )
    run_parser.add_argument("--output", help=output_help)
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )

    check_parser = add_command(
        "check",
        _check,
        "run the quality rules; exits with 1 on an error, but not on a warning",
    )
    target_group = check_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--data", help=data_help)
    target_group.add_argument("--warehouse", help=warehouse_help)

    land_parser = add_command(
        "land",
        _land,
        "add a folder of downloaded files, of any size, to the landing area",
    )
    land_parser.add_argument("folder")
    land_parser.add_argument("--data", required=True, help=data_help)
    land_parser.add_argument(
        "--source-id",
        required=True,
        type=int,
        help="id of the source that delivered them",
    )
    land_parser.add_argument(
        "--layout",
        required=True,
        choices=("emendas", "obras", "financas", "localidades", "malhas"),
    )
    land_parser.add_argument(
        "--encoding", default="UTF-8", choices=("UTF-8", "ISO-8859-1")
    )
    land_parser.add_argument(
        "--force",
        action="store_true",
        help="also take files whose name is already held",
    )

    import_parser = add_command(
        "import",
        _import,
        "deliver large CSV files of one source table, for the next update_warehouse",
    )
    import_parser.add_argument("table", choices=EXPORTED_TABLES)
    import_parser.add_argument("files", help="a CSV file, a folder or a pattern")
    import_parser.add_argument("--warehouse", required=True, help=warehouse_help)
    import_parser.add_argument(
        "--encoding", default="UTF-8", choices=("UTF-8", "ISO-8859-1")
    )
    import_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )

    load_parser = add_command(
        "load",
        _load,
        "stage one large CSV or JSON file in many tasks, without landing it",
    )
    load_parser.add_argument("layout", choices=LAYOUTS)
    load_parser.add_argument("file")
    load_parser.add_argument("--warehouse", required=True, help=warehouse_help)
    load_parser.add_argument("--data", help=data_help)
    load_parser.add_argument(
        "--source-id",
        required=True,
        type=int,
        help="id of the source that delivered it",
    )
    load_parser.add_argument(
        "--encoding", default="UTF-8", choices=("UTF-8", "ISO-8859-1")
    )

    lookup_parser = add_command(
        "lookup",
        _lookup,
        "find rows in the tables of lookup_stored_facts or update_lookups",
    )
    lookup_parser.add_argument("by", choices=(*LOOKUPS, WINDOW))
    lookup_parser.add_argument(
        "keys",
        nargs="+",
        help="the values to find, or a window's west, south, east and north",
    )
    lookup_parser.add_argument("--warehouse", required=True, help=warehouse_help)
    lookup_parser.add_argument("--output", help=output_help)

    follow_parser = add_command(
        "follow", _follow, "stream a feed of one source table into the warehouse"
    )
    follow_parser.add_argument("table", choices=STREAM_STARTERS)
    follow_parser.add_argument(
        "--feed", required=True, help="folder in which the table's Parquet files arrive"
    )
    follow_parser.add_argument("--warehouse", required=True, help=warehouse_help)
    follow_parser.add_argument(
        "--interval",
        help='keep running, such as "5 minutes"; without it, stop when caught up',
    )
    follow_parser.add_argument("--max-files", type=int, help="files per batch")

    show_parser = add_command("show", _show, "list the warehouse's tables, or read one")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--warehouse", required=True, help=warehouse_help)
    show_parser.add_argument("--output", help=output_help)
    show_parser.add_argument(
        "--unused",
        action="store_true",
        help="list the data folders that no table uses any more",
    )

    sql_parser = add_command(
        "sql",
        _sql,
        "query the warehouse in Spark SQL, writing _ for the / in table names",
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument("--warehouse", required=True, help=warehouse_help)
    sql_parser.add_argument("--output", help=output_help)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if the data violates a quality rule or a constraint."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except UsageError as error:
        parser.error(str(error))
    except (QualityError, ConstraintViolation, RecordTooLong) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
