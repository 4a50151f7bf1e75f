"""Command-line interface for running a job by name: ``python -m turnout JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from turnout.plans import (
    defects,
    live,
    people,
    publishing,
    quality,
    renewals,
    spending,
    ticketing,
    visits,
)
from turnout.session import build_session

JOB_MODULES = (
    publishing,
    quality,
    ticketing,
    visits,
    renewals,
    people,
    spending,
    defects,
    live,
)

# Options that some jobs accept in addition to the data directory, as name -> (type, help text).
_JOB_OPTIONS = {
    "output": (str, "where the job keeps its stored tables"),
    "seed": (int, "seed of the random draws"),
    "window": (int, "number of recent fixtures that decide who has lapsed"),
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job from ``modules``, then print its result or save it as Parquet."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    result_df = jobs[job_name](build_session(f"turnout {job_name}"), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="turnout", description="Run a job on stored tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=60, help="rows to print"
        )
        for option, (option_type, help_text) in _JOB_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(
                    f"--{option}",
                    type=option_type,
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
    return parser
