"""Run the meter job, any query or a compaction from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from gridtally import queries
from gridtally.plans.maintenance import compact
from gridtally.plans.meter_job import MeterJob
from gridtally.scratch import clear_scratch
from gridtally.session import build_session
from gridtally.sources.inputs import CatalogInputs, Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.schemas import FEEDS
from gridtally.sources.tables import Table


def _read_instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS_BY_TYPE = {
    bool: json.loads,
    int: int,
    date: date.fromisoformat,
    datetime: _read_instant,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name in queries.__all__:
            query = getattr(queries, name)
            params = [f"[{param}]" for param in _get_default_params(query)]
            print(f"{name}:", inspect.getdoc(query).splitlines()[0], *params)
        return
    try:
        options.action(build_session(options.master), options)
    finally:
        clear_scratch()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.namespace:
        inputs = CatalogInputs(spark, options.namespace)
    else:
        inputs = Inputs(spark, options.inputs)
    job = MeterJob(spark, options.output, decimals=options.decimals)
    unreadable_feeds = job.run_from(inputs, options.feeds)
    if options.key_screen:
        job.readings.keep_key_screen()
    if options.publish:
        job.publish(options.publish)
    if unreadable_feeds:
        raise SystemExit(
            f"The tables are up to date but for these feeds: {', '.join(unreadable_feeds)}."
        )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = getattr(queries, options.name)
    result = query(spark, options.inputs, **_parse_query_kwargs(query, options.set))
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows)


def _parse_query_kwargs(query: Callable, assignments: Sequence[str]) -> dict:
    """Parse `name=value` pairs, converting each value to the type of the parameter's default."""
    defaults = _get_default_params(query)
    kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}, only {list(defaults)}."
            )
        kwargs[name] = _PARSERS_BY_TYPE.get(type(defaults[name]), str)(text)
    return kwargs


def _get_default_params(query: Callable) -> dict:
    params = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Table(spark, options.table, Layout(options.date_column, options.cluster_by))
    if not table.exists():
        raise SystemExit(f"There is no table at {table.path}.")
    for day, (files_before, files_after) in compact(table).items():
        print(f"{day}: {files_before} files before, {files_after} after")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("gridtally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; not under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    inputs_help = "folder that holds the input tables as <name>.parquet"

    subparsers.add_parser("list", help="list the queries with their parameters")

    run_parser = subparsers.add_parser(
        "run", help="bring the meter job's tables up to date"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--inputs", help=inputs_help)
    source_group.add_argument(
        "--namespace", help="catalog namespace that holds the input tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder of the job's tables"
    )
    run_parser.add_argument(
        "--feeds", type=int, nargs="+", choices=FEEDS, default=list(FEEDS)
    )
    run_parser.add_argument(
        "--decimals", type=int, help="add exactly, at this many decimal places"
    )
    run_parser.add_argument(
        "--publish", help="catalog namespace to offer the job's tables in"
    )
    run_parser.add_argument(
        "--key-screen",
        action="store_true",
        help="let new readings skip the merge in later runs",
    )
    run_parser.set_defaults(action=_run_job)

    query_parser = subparsers.add_parser(
        "query", help="run one query, and show or save its result"
    )
    query_parser.add_argument("name", choices=queries.__all__, metavar="name")
    query_parser.add_argument("--inputs", required=True, help=inputs_help)
    query_parser.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="its parameters"
    )
    query_parser.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --save"
    )
    query_parser.set_defaults(action=_run_query)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files of a table written here"
    )
    compact_parser.add_argument("table", help="folder of the table")
    compact_parser.add_argument(
        "--date-column", default="reading_date", help="its partition column"
    )
    compact_parser.add_argument(
        "--cluster-by", nargs="+", default=[], help="columns to cluster on"
    )
    compact_parser.set_defaults(action=_run_compaction)
    return parser
