"""Command-line interface. See ``python -m bankgauge --help``."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from bankgauge.jobs import Job, get_all_jobs, get_job_description, get_job_settings
from bankgauge.plans import loading, merges
from bankgauge.plans.full_run import STAGE_TABLES, PipelineRun, ValidationFailed
from bankgauge.session import build_session
from bankgauge.sources import flat_files
from bankgauge.sources.inputs import InputError, input_path, read_validated_parquet
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import ForeignLocation, IncompleteTable, Warehouse

MAX_DISPLAY_ROWS = 20
MAX_COLUMN_WIDTH = 40

# Maps each merged table to its store class and the input tables that define the schemas of its
# initial load and its incremental batches.
MERGED_TABLES = {
    "statements": (merges.StoredStatements, "raw_financials", "raw_financials"),
    "prices": (merges.StoredPriceHistory, "raw_prices", "raw_prices"),
    "loans": (merges.StoredLoanBook, "raw_loans", "loan_status_updates"),
}


class UsageError(ValueError):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a short message on errors that the user can fix."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bankgauge").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        UsageError,
        InputError,
        ForeignLocation,
        IncompleteTable,
        ValidationFailed,
    ) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    except AnalysisException as exc:
        parser.exit(1, f"{parser.prog}: {exc.getMessage()}\n")


def list_jobs(_: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    for name, job in sorted(get_all_jobs().items()):
        print(f"{name:<30}{get_job_description(job)}")


def describe_job(options: argparse.Namespace) -> None:
    """Show a job's import path, description and settings with their defaults."""
    job = _get_job(options.name)
    print(f"{job.__module__}.{job.__name__}\n\n{inspect.getdoc(job)}\n")
    for name, default in get_job_settings(job).items():
        print(f"  {name} = {default}")


def run_all(options: argparse.Namespace) -> None:
    """Run the pipeline from the raw tables to the report, skipping up-to-date stages."""
    pipeline = PipelineRun(
        options.input, Warehouse(build_session(), options.output), options.report_day
    )
    if options.stage:
        pipeline.run_stages(options.stage)
    else:
        pipeline.run(options.force)
        _show(pipeline.inventory())


def run_job(options: argparse.Namespace) -> None:
    """Run one job, and show its result or save it as Parquet."""
    job = _get_job(options.name)
    settings = dict(_parse_job_setting(job, assignment) for assignment in options.set)
    if options.output:
        if "output_dir" not in get_job_settings(job):
            raise UsageError(
                f"{options.name} stores nothing; use --save to keep its result"
            )
        settings["output_dir"] = options.output
    result_df = job(build_session(), options.input, **settings)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _show(result_df)


def load_feeds(options: argparse.Namespace) -> None:
    """Overwrite the base tables from CSV feeds that match the raw table schemas."""
    spark = build_session()
    _show(
        loading.load_csv_feeds(spark, options.feeds, options.output, not options.split)
    )


def import_files(options: argparse.Namespace) -> None:
    """Create an input table from plain CSV files."""
    spark = build_session()
    if options.table == "csv_lines":
        df = flat_files.read_delivered_lines(spark, options.files)
    else:
        df = flat_files.read_export(
            spark, options.files, options.table, not options.split
        )
    df.write.parquet(input_path(options.into, options.table))


def merge_delivery(options: argparse.Namespace) -> None:
    """Merge a Parquet batch into a stored table, or run the table's initial load."""
    store_cls, initial_input, incremental_input = MERGED_TABLES[options.table]
    spark = build_session()
    store = store_cls(Warehouse(spark, options.output))
    if options.first:
        store.build(read_validated_parquet(spark, options.delivery, initial_input))
    else:
        store.merge(read_validated_parquet(spark, options.delivery, incremental_input))
    _show(store.read())


def list_superseded(options: argparse.Namespace) -> None:
    """List the folders superseded by newer versions, so a retention policy can expire them."""
    warehouse = Warehouse(build_session(), options.output)
    merged_tables = warehouse.files.names_in(warehouse.path("merged"))
    for store in (
        warehouse,
        *[KeyedTable(warehouse, name, keys=()) for name in merged_tables],
    ):
        for folder in store.superseded_folders():
            print(folder)


def run_sql(options: argparse.Namespace) -> None:
    """Query the stored tables and the summary view by name."""
    warehouse = Warehouse(build_session(), options.output)
    warehouse.attach()
    if warehouse.has_table("quarterly_financials"):
        loading.publish_summary_view(warehouse)
    _show(warehouse.database.sql(options.query))


def _get_job(name: str) -> Job:
    job = get_all_jobs().get(name)
    if job is None:
        raise UsageError(f"There is no job {name!r}; 'list' shows them all")
    return job


def _parse_job_setting(job: Job, assignment: str) -> tuple[str, object]:
    """Parse ``name=value`` as a date if the default is one, else as JSON, falling back to text."""
    name, _, value = assignment.partition("=")
    defaults = get_job_settings(job)
    if name not in defaults:
        raise UsageError(
            f"{job.__name__} has no setting {name!r}; it has {list(defaults)}"
        )
    default = defaults[name]
    if isinstance(default, dt.date):
        try:
            parsed = type(default).fromisoformat(value)
        except ValueError as exc:
            raise UsageError(f"{name}: {exc}") from exc
        is_naive = isinstance(parsed, dt.datetime) and parsed.tzinfo is None
        return name, parsed.replace(tzinfo=dt.UTC) if is_naive else parsed
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bankgauge", description="Bank analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    input_help = "folder of the input tables"
    output_help = "output location"

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", list_jobs)
    add_command("describe", describe_job).add_argument("name")

    run_parser = add_command("run", run_all)
    run_parser.add_argument("--input", required=True, help=input_help)
    run_parser.add_argument("--output", required=True, help=output_help)
    run_parser.add_argument(
        "--report-day", required=True, type=dt.date.fromisoformat, help="YYYY-MM-DD"
    )
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stage", action="append", choices=STAGE_TABLES, help="run only this"
    )
    stage_group.add_argument(
        "--force", action="store_true", help="rerun finished stages too"
    )

    job_parser = add_command("job", run_job)
    job_parser.add_argument("name")
    job_parser.add_argument("--input", required=True, help=input_help)
    job_parser.add_argument(
        "--output", help=f"{output_help}, for jobs that store tables"
    )
    job_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a setting"
    )
    job_parser.add_argument("--save", help="new folder for the result")

    load_parser = add_command("load", load_feeds)
    load_parser.add_argument(
        "--feeds", required=True, help="folder with one CSV folder per raw table"
    )
    load_parser.add_argument("--output", required=True, help=output_help)

    import_parser = add_command("import", import_files)
    import_parser.add_argument(
        "table", choices=[*flat_files.HEADER_MAPPINGS, "csv_lines"]
    )
    import_parser.add_argument(
        "--files", required=True, help="a CSV file, or a folder of them"
    )
    import_parser.add_argument("--into", required=True, help=input_help)

    split_help = "share each large file between tasks; no field may hold a line break"
    for csv_parser in (load_parser, import_parser):
        csv_parser.add_argument("--split", action="store_true", help=split_help)

    merge_parser = add_command("merge", merge_delivery)
    merge_parser.add_argument("table", choices=MERGED_TABLES)
    merge_parser.add_argument(
        "--delivery", required=True, help="a Parquet file or folder"
    )
    merge_parser.add_argument("--output", required=True, help=output_help)
    merge_parser.add_argument(
        "--first", action="store_true", help="build the table from this delivery"
    )

    add_command("superseded", list_superseded).add_argument(
        "--output", required=True, help=output_help
    )

    sql_parser = add_command("sql", run_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument("--output", required=True, help=output_help)
    return parser
