"""Run a job by name. Options map to the job function's parameters, except keyword-only ones."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from subtally.jobs import discover_jobs
from subtally.session import build_session
from subtally.sources import DatabaseSource


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, source, output_dir, show_rows, jdbc_options_path, num_connections = map(
        options.pop, ("job", "source", "save", "show", "jdbc_options", "connections")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("subtally").setLevel(logging.INFO)

    spark = build_session()
    if source.startswith("jdbc:"):
        jdbc_options = (
            json.loads(jdbc_options_path.read_text()) if jdbc_options_path else {}
        )
        source = DatabaseSource(spark, source, jdbc_options, num_connections)
    result = job(spark, source, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(show_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source", help="a folder of Parquet tables, a warehouse or a JDBC address"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    common.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="or else print some"
    )
    common.add_argument(
        "--jdbc-options",
        metavar="FILE",
        type=Path,
        help="JSON with user, password and the like",
    )
    common.add_argument(
        "--connections", type=int, default=8, help="per table of a JDBC source"
    )

    parser = argparse.ArgumentParser(prog="subtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        summary = job_doc.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=job_doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                continue
            display_default = (
                "today" if parameter.name == "run_day" else parameter.default
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=None if display_default is None else f"default: {display_default}",
                **_get_argparse_kwargs(parameter.annotation),
            )
    return parser


def _get_argparse_kwargs(annotation: type) -> dict:
    """Return the ``add_argument`` kwargs for a type annotation, which may be ``T | None``."""
    arg_type = (get_args(annotation) or (annotation,))[0]
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if arg_type is date else arg_type}
