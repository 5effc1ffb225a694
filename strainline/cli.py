"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from strainline.jobs import (
    backfill,
    combined,
    daily,
    end_to_end,
    exploration,
    ingest,
    rule_sets,
    training,
    upserts,
)
from strainline.plans.catalog import get_named_queries
from strainline.session import build_session
from strainline.sources import folders
from strainline.sources.tables import write_table
from strainline.streaming import commands as streams


def query(spark: SparkSession, name: str, warehouse: str, output: str) -> DataFrame:
    """Run a named query on a warehouse directory and write the result under that name."""
    queries = get_named_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return write_table(queries[name](spark, warehouse), folders.join_path(output, name))


CLI_COMMANDS = (
    end_to_end.run_all,
    end_to_end.combine_uploads,
    backfill.backfill_history,
    daily.daily_from_exports,
    daily.daily_from_records,
    combined.combine_tables,
    combined.score_records,
    training.train_pooled,
    training.train_personal,
    rule_sets.train_rule_sets,
    training.apply_models,
    training.apply_personal,
    exploration.explore_records,
    ingest.inspect_exports,
    ingest.land_exports,
    ingest.compare_exports,
    ingest.land_sheets,
    ingest.validate_sheets,
    ingest.audit_records,
    upserts.merge_fresh_days,
    upserts.apply_corrections,
    upserts.rescore_arrivals,
    streams.follow_exports,
    streams.follow_days,
    streams.follow_records,
    streams.follow_quality,
    streams.follow_sleeps,
    streams.follow_silences,
    streams.follow_alerts,
    streams.follow_predictions,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = args.pop("job")
    spark = build_session(args.pop("master"))
    try:
        result = job(spark, **args)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    for table in [result] if isinstance(result, DataFrame) else vars(result).values():
        if isinstance(table, DataFrame):
            table.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strainline", description="Overload-risk analytics."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if not started by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in CLI_COMMANDS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        summary = description.partition("\n")[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type = (
            _instant if parameter.annotation is datetime else parameter.annotation
        )
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(flag, type=arg_type, default=parameter.default)


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
