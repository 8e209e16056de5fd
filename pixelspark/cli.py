"""Command-line interface: ``python -m pixelspark JOB --data FOLDER [--out FOLDER] [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from pixelspark import plans, streaming
from pixelspark.session import build_session
from pixelspark.sources.results import Results
from pixelspark.sources.tables import Layout


def jobs() -> dict[str, Callable]:
    """Discover jobs: public functions in the job packages that take ``spark`` followed by at least one parameter."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return len(parameters) > 1 and parameters[0] == "spark"


def build_job_kwargs(
    job: Callable, base_kwargs: dict[str, Any], overrides: dict[str, Any]
) -> dict[str, Any]:
    """Build the job's keyword arguments. A dotted key in ``overrides`` sets a nested field of a config object."""
    parameters = inspect.signature(job).parameters
    kwargs = {
        name: value
        for name, value in base_kwargs.items()
        if name in parameters and value is not None
    }
    for dotted_key, value in overrides.items():
        name, *fields = dotted_key.split(".")
        if name not in parameters:
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        kwargs[name] = _replace_nested_field(
            kwargs.get(name, parameters[name].default), fields, value
        )
    return kwargs


def _replace_nested_field(settings: Any, fields: list[str], value: Any) -> Any:
    if not fields:
        return value
    return dataclasses.replace(
        settings,
        **{
            fields[0]: _replace_nested_field(
                getattr(settings, fields[0]), fields[1:], value
            )
        },
    )


def _assignment(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = jobs()
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="pixelspark",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("--data", type=Layout, help="folder of the input tables")
    parser.add_argument(
        "--out",
        help="results folder; the job's main result is written to its table 'result'",
    )
    parser.add_argument(
        "--config", type=Path, help="JSON file of parameter names and values"
    )
    parser.add_argument(
        "--set", action="append", type=_assignment, default=[], metavar="NAME=VALUE"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pixelspark").setLevel(logging.INFO)
    job = jobs_by_name[args.job]
    spark = build_session()
    store = Results.open(spark, args.out, args.job)
    overrides = (json.loads(args.config.read_text()) if args.config else {}) | dict(
        args.set
    )
    result = job(
        spark,
        **build_job_kwargs(job, {"data": args.data, "out": store.root}, overrides),
    )
    if isinstance(result, DataFrame):
        store.write("result", result).show()
