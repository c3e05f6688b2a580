"""Run a job from the command line: `python -m foldspar JOB DATA_DIR [NAME=VALUE ...]`."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from foldspar import plans
from foldspar.runtime import get_session, temporary_scratch
from foldspar.streaming import jobs as streaming_jobs


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs exported by the `plans` and streaming job modules, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        *(importlib.import_module(module.name) for module in module_infos),
        streaming_jobs,
    ]
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {inspect.getdoc(jobs[name]).splitlines()[0]}" for name in jobs
    ]
    parser = argparse.ArgumentParser(
        prog="foldspar",
        epilog="jobs:\n" + "\n".join(sorted(summaries)),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the job's input"
    )
    parser.add_argument(
        "parameters",
        nargs="*",
        type=_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as out_dir=/results or seed=7",
    )
    parser.add_argument(
        "--write", metavar="PATH", help="store the result as a new Parquet table"
    )
    parser.add_argument(
        "--clean",
        action="store_true",
        help="remove this run's scratch tables when it ends",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the job named on the command line, then show its result or write it to Parquet."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = dict(args.parameters)
    try:
        inspect.signature(job).bind(None, args.data_dir, **parameters)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldspar").setLevel(logging.INFO)
    spark = get_session(args.job)
    with temporary_scratch(spark) if args.clean else nullcontext():
        result = job(spark, args.data_dir, **parameters)
        if args.write:
            result.write.parquet(args.write)
        else:
            result.show(
                vertical=len(result.columns) > 20,
                n=2 if len(result.columns) > 20 else 20,
            )
