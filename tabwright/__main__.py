"""Run one job: ``python -m tabwright JOB SOURCE [--output FOLDER] [--set NAME=JSON ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from tabwright.catalog import jobs
from tabwright.session import build_session
from tabwright.sources.output import Output


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(
    argv: Sequence[str] | None = None, known: Mapping[str, Callable] | None = None
) -> None:
    """Run the named job and show its result, or write it to the job's output directory."""
    known = known or jobs()
    jobs_help = "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in known.items()
    )
    parser = argparse.ArgumentParser(
        "tabwright",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=known, metavar="JOB")
    parser.add_argument(
        "source", help="the folder of input tables, or one table's path"
    )
    parser.add_argument(
        "--output", help="the folder for result.parquet and the job's other outputs"
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a job argument",
    )
    args = parser.parse_args(argv)

    job, options = known[args.job], dict(args.set)
    supported_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := set(options) - set(supported_options):
        parser.error(
            f"{args.job} takes {supported_options}, not {sorted(unknown_options)}"
        )
    if "output_dir" in supported_options:
        options.setdefault("output_dir", args.output)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, args.source, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{error}\n")
    if args.output:
        Output(spark, args.output).write({"result.parquet": result})
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
