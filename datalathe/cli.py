"""Command-line interface. Each job is a subcommand whose options are derived from the job's signature."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from datalathe.plans.assistant import jobs as assistant_jobs
from datalathe.plans.countries import classification, scoring, segments
from datalathe.plans.deliveries import ingest, modelling, preparation, serving
from datalathe.plans.demand import (
    analysis,
    ensemble,
    features,
    forecasting,
    history,
    planning,
    upkeep,
)
from datalathe.plans.embeddings import jobs as embedding_jobs
from datalathe.plans.evaluation import jobs as evaluation_jobs
from datalathe.plans.images import jobs as image_jobs
from datalathe.plans.images import training
from datalathe.plans.language import jobs as language_jobs
from datalathe.plans.retrieval import evaluation
from datalathe.plans.retrieval import jobs as retrieval_jobs
from datalathe.plans.staff import jobs as staff_jobs
from datalathe.session import get_session
from datalathe.sources.writers import write_parquet
from datalathe.streaming import assistant, demand, indexing, monitoring
from datalathe.streaming.runner import Pace

_JOB_MODULES = (
    *(history, features, analysis, forecasting, ensemble, planning, upkeep),
    *(ingest, preparation, modelling, serving),
    *(scoring, classification, segments),
    *(staff_jobs, image_jobs, training, embedding_jobs, evaluation_jobs, language_jobs),
    *(retrieval_jobs, evaluation, assistant_jobs),
    *(assistant, demand, indexing, monitoring),
)
_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "dt.date": {"type": dt.date.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}


def _is_job_function(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_spark_first = list(signature.parameters)[:1] == ["spark"]
    return (
        takes_spark_first
        and signature.return_annotation == "DataFrame"
        and not name.startswith(("_", "read_"))
    )


def available_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take a SparkSession and return a DataFrame, except readers."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job_function(name, function)
    }


def _polling_every(seconds: str) -> Pace:
    return Pace(poll_seconds=int(seconds))


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name in _OPTION_TYPES:
            required = parameter.default is parameter.empty
            help_text = (
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                help=help_text,
                **_OPTION_TYPES[type_name],
            )
        elif type_name == "Pace":
            help_text = "keep running and look for new files this often"
            subparser.add_argument(
                "--poll-seconds",
                dest=name,
                metavar="SECONDS",
                type=_polling_every,
                help=help_text,
            )
    subparser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparser.add_argument(
        "--result-dir",
        help="write the result as Parquet instead of showing its first rows",
    )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="datalathe", description="Applied data science jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    cores = options.pop("cores", None)
    result_dir = options.pop("result_dir", None)
    result = job(get_session(cores), **options)
    if result_dir is None:
        result.show(truncate=60)
    else:
        print(write_parquet(result, result_dir))
