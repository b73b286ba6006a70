"""Run one job from the command line."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shutterkeep import remote, streaming
from shutterkeep.plans import archive, catalog, harvest, mirror, predictions
from shutterkeep.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (catalog, harvest, mirror, archive, predictions, streaming, remote)
    for name in module.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and save or show its result."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    result_df = JOBS[args.job](spark, args.input_dir, args.out_dir, **dict(args.option))
    if args.save is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shutterkeep", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            epilog=_describe_options(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input_dir", help="the folder that the job reads")
        subparser.add_argument(
            "out_dir", nargs="?", help="where jobs write; without it, a trial run"
        )
        subparser.add_argument(
            "-o",
            "--option",
            action="append",
            type=_parse_option,
            default=[],
            metavar="NAME=VALUE",
        )
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def _describe_options(job: Callable[..., DataFrame]) -> str | None:
    options = list(inspect.signature(job).parameters.values())[3:]
    return (
        "job options:\n" + "\n".join(f"  {option}" for option in options)
        if options
        else None
    )


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, reading the value as a Python literal or falling back to a string."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value
