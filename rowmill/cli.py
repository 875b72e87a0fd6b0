"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from rowmill.jobs import (
    baskets,
    chained,
    classifiers,
    cleaning,
    clustering,
    records,
    scoring,
    sentences,
    tasks,
    text_files,
)
from rowmill.session import session_builder
from rowmill.sources import paths
from rowmill.sources.tables import write_table
from rowmill.streaming import jobs as streams

_JOB_MODULES = (
    records,
    cleaning,
    text_files,
    clustering,
    classifiers,
    chained,
    scoring,
    baskets,
    sentences,
    tasks,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``spark`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if (signature := inspect.signature(function)).return_annotation is DataFrame
        and "spark" in signature.parameters
    }


JOBS = discover_jobs(*_JOB_MODULES, streams)

# argparse settings for each parameter type. Callable parameters are not exposed as options.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}
_HELP = {
    "data_dir": "the folder that holds the tables",
    "root": "the folder that holds the owners' folders",
    "source": "files to read instead of the job's usual input",
    "training_source": "files to learn from instead of the job's usual table",
    "output": "the folder to write to",
    "model": "a name in the table saved_models, or the absolute path of a model's folder",
    "time_limit": "the seconds after which a flow fails, or 0 for no limit",
    "follow": "keep running as new files arrive",
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run the job named in ``argv``, optionally save its result, and show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    spark = session_builder(f"rowmill {job_name}").getOrCreate()
    try:
        if save_path:
            paths.require_new(spark, save_path)
        result_df = jobs[job_name](spark, **options)
        (write_table(result_df, save_path) if save_path else result_df).show(
            truncate=60
        )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        sys.exit(f"{job_name}: {error}")


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowmill", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the returned rows to this new folder, as Parquet",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(command, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    help_text = _HELP.get(parameter.name, "")
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, help=help_text, **_ARGPARSE_KWARGS_BY_TYPE.get(arg_type, {})
        )
    elif arg_type in _ARGPARSE_KWARGS_BY_TYPE or str in (arg_type, *get_args(arg_type)):
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text += "" if parameter.default is None else " (default: %(default)s)"
        parser.add_argument(
            flag,
            default=parameter.default,
            help=help_text,
            **_ARGPARSE_KWARGS_BY_TYPE.get(arg_type, {}),
        )
