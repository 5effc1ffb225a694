"""CLI for the corpus operators. Each subcommand runs one report and writes it as a table."""

import argparse
import inspect
from collections.abc import Sequence

from strainline.llm import queries
from strainline.session import build_session
from strainline.sources import folders
from strainline.sources.tables import write_table

REPORTS = (
    queries.secret_spans,
    queries.license_notices,
    queries.document_languages,
    queries.document_quality,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copy_components,
    queries.source_mix,
    queries.token_digests,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report, write it to ``<output>/<report name>`` and show its first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    report = args.report
    spark = build_session(args.master)
    path = folders.join_path(args.output, report.__name__)
    try:
        # Fail fast on invalid paths, since some reports train for a long time before writing.
        folders.require_exists(spark, args.warehouse)
        folders.require_replaceable(spark, path)
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    write_table(report(spark, args.warehouse), path).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=__package__, description="Reports on a text corpus."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if not started by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        name = report.__name__.replace("_", "-")
        description = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "warehouse", help="the folder of documents, labels and embeddings"
        )
        subparser.add_argument("output", help="the folder that gets the report")
        subparser.set_defaults(report=report)
    return parser
