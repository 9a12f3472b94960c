"""Command-line interface: ``python -m wildgrid <job> <arguments>`` runs a job by name."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wildgrid import plans, streaming
from wildgrid.session import create_session_builder
from wildgrid.sources.tables import write_folder

PREVIEW_ROWS = 20

Jobs = Mapping[str, Callable[..., DataFrame]]


def find_jobs() -> Jobs:
    """Return the functions that the job modules export in ``__all__``, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build one subcommand per job; required parameters are positional, the rest are options."""
    parser = argparse.ArgumentParser("wildgrid", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted((jobs or find_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--show", type=int, default=PREVIEW_ROWS, help="result rows to print"
        )
        command.add_argument(
            "--save", help="a Parquet folder to replace with the whole result"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                command.add_argument(parameter.name, type=parameter.annotation)
            elif default is False:
                command.add_argument(flag, action="store_true")
            else:
                command.add_argument(flag, default=default, type=type(default or ""))
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one of ``jobs`` (the habitat jobs by default) and print the first rows of its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, preview_rows, output_dir = map(args.pop, ("job", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wildgrid").setLevel(logging.INFO)
    result = job(create_session_builder().getOrCreate(), **args)
    (write_folder(result, output_dir) if output_dir else result).show(
        preview_rows, truncate=40
    )
