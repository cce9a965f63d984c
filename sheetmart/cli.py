"""Run one job from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from sheetmart.queries import (
    audits,
    cleaning,
    incremental,
    pricing,
    reports,
    star,
    streams,
    workbooks,
)
from sheetmart.session import build_session
from sheetmart.sources.warehouse import publish

JOB_MODULES = (
    workbooks,
    star,
    cleaning,
    audits,
    reports,
    pricing,
    incremental,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    if args.every and "every" not in job_params:
        parser.error(f"{args.job} is no stream, so --every does not apply")
    options = {"output_dir": args.output, "every": args.every}
    options = {name: value for name, value in options.items() if name in job_params}
    result = job(build_session(), args.data_dir, **options)
    if args.output and "output_dir" not in job_params:
        result = publish(result, args.job, args.output)
    result.show(args.show)


def _build_parser(known: dict[str, Callable]) -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in known.items()
    ]
    parser = argparse.ArgumentParser(
        prog="sheetmart",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=known, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder with the landed tables or the workbook folders"
    )
    parser.add_argument(
        "--output", help="warehouse folder; without it no table outlasts the run"
    )
    parser.add_argument(
        "--every", help='keep a stream running at this interval, e.g. "5 minutes"'
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    return parser
