"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from comeback.jobs import JOBS
from comeback.operators.features import SPLITS, Periods
from comeback.session import build_session
from comeback.sources.tables import Table


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="comeback", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless the launcher names one"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the result as a table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for parameter in _get_optional_params(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    try:
        _run(args)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"{args.job}: {error}") from error


def _run(args: argparse.Namespace) -> None:
    options = vars(args)
    if SPLITS[0] in options:
        options["periods"] = Periods(*(tuple(options[split]) for split in SPLITS))
    job = JOBS[args.job]
    spark = build_session(args.master)
    result_df = job(
        spark,
        args.data_dir,
        **{p.name: options[p.name] for p in _get_optional_params(job)},
    )
    if args.save:
        result_df = Table(spark, args.save).replace(result_df)
    result_df.show(args.show, truncate=60)


def _get_optional_params(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_text = "default: %(default)s"
    match default:
        case Periods():
            for split, date_range in vars(default).items():
                parser.add_argument(
                    f"--{split}",
                    nargs=2,
                    metavar="DAY",
                    default=date_range,
                    help=help_text,
                )
        case None:
            parser.add_argument(
                flag, metavar="FOLDER", help="default: under spark.checkpoint.dir"
            )
        case (first, *_):
            parser.add_argument(
                flag, nargs="+", type=type(first), default=default, help=help_text
            )
        case _:
            parser.add_argument(
                flag, type=parameter.annotation, default=default, help=help_text
            )
