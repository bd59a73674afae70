"""The command line: `python -m salescurve JOB --source PLACE [--destination FOLDER] ...`."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from salescurve.plans import (
    curves,
    extracts,
    forecasts,
    incremental,
    ledger_audits,
    models,
    outlooks,
    peers,
    quality,
    runs,
    sales,
)
from salescurve.plans.steps import curve_building, estimation, extraction, fitting
from salescurve.rules import RUN_FEEDS, Codes
from salescurve.session import build_session
from salescurve.sources.database import Database
from salescurve.sources.inputs import CsvFolder, Source, SourceSystem, CatalogSource
from salescurve.sources.outputs import Outputs
from salescurve.sources.schemas import INPUT_SCHEMAS
from salescurve.streaming import forecasts as live_forecasts
from salescurve.streaming import sales as live_sales

_JOB_MODULES = (
    *(
        runs,
        extracts,
        ledger_audits,
        quality,
        sales,
        curves,
        peers,
        models,
        forecasts,
        outlooks,
    ),
    *(incremental, live_sales, live_forecasts),
    *(extraction, curve_building, fitting, estimation),
)

_SOURCE_HELP = (
    "a Parquet folder, csv:FOLDER, csv-lines:FOLDER (no value spans lines, so files can be split),"
    " warehouse:DATABASE or a jdbc: address"
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose first parameters are `spark` and `source`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for each job parameter."""
    parser = argparse.ArgumentParser(
        "salescurve", description="Ticket sales jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--source", required=True, metavar="PLACE", help=_SOURCE_HELP
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="NAME=PLACE",
            help="read one input table from another place",
        )
        subparser.add_argument(
            "--jdbc-options",
            type=Path,
            metavar="FILE",
            help="JSON with user, password and so on",
        )
        subparser.add_argument(
            "--names",
            type=Path,
            metavar="FILE",
            help='JSON with the "tables" and "columns" to map',
        )
        _add_dataclass_options(subparser, Codes)
        subparser.add_argument(
            "--result", metavar="FOLDER", help="a new folder for the result"
        )
        for param in _get_job_parameters(job):
            _add_parameter_options(subparser, param)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its output to `--result`, or show the first rows if that is not set."""
    args = build_parser().parse_args(argv)
    job = discover_jobs()[args.job]
    job_kwargs = {
        param.name: _resolve_argument(param, args) for param in _get_job_parameters(job)
    }
    df = job(
        build_session(f"salescurve {args.job}"),
        _build_source_system(args),
        **job_kwargs,
    )
    if args.result:
        df.write.parquet(args.result)
    else:
        df.show()


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_parameter_options(
    parser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    if param.name == "destination":
        required = param.default is param.empty
        parser.add_argument("--destination", required=required, metavar="FOLDER")
        parser.add_argument(
            "--database", help="also register replaced tables in this database"
        )
    elif param.name == "runs":
        parser.add_argument(
            "--runs", type=Path, metavar="FILE", help="JSON with settings by run"
        )
    elif dataclasses.is_dataclass(param.annotation):
        _add_dataclass_options(parser, param.annotation)
    else:
        _add_option(parser, param.name, param.annotation, param.default)


def _add_dataclass_options(parser: argparse.ArgumentParser, cls: type) -> None:
    for field in dataclasses.fields(cls):
        _add_option(parser, field.name, field.type, field.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    value_type = next(iter(get_args(annotation)), annotation)
    flag = f"--{name.replace('_', '-')}"
    required = default is inspect.Parameter.empty
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    parser.add_argument(
        flag,
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if get_origin(annotation) is tuple else None,
        choices=list(RUN_FEEDS) if name == "run" else None,
        required=required,
        default=default,
        help=None if required else "default: %(default)s",
    )


def _resolve_argument(param: inspect.Parameter, args: argparse.Namespace) -> Any:
    if param.name == "destination":
        return args.destination and Outputs(args.destination, args.database)
    if param.name == "runs":
        return {
            run: runs.RunSettings(**settings)
            for run, settings in _load_json(args.runs).items()
        }
    if dataclasses.is_dataclass(param.annotation):
        return _build_dataclass(param.annotation, args)
    return getattr(args, param.name)


def _build_dataclass[T](cls: type[T], args: argparse.Namespace) -> T:
    return cls(*(getattr(args, field.name) for field in dataclasses.fields(cls)))


def _load_json(path: Path | None) -> dict[str, Any]:
    return json.loads(path.read_text()) if path else {}


def _build_source_system(args: argparse.Namespace) -> SourceSystem:
    jdbc_options = _load_json(args.jdbc_options)
    overrides = dict(entry.split("=", 1) for entry in args.table)
    if unknown_tables := sorted(overrides.keys() - INPUT_SCHEMAS.keys()):
        raise SystemExit(f"no such input table: {', '.join(unknown_tables)}")
    sources = {
        name: _parse_source(overrides.get(name, args.source), jdbc_options)
        for name in INPUT_SCHEMAS
    }
    return SourceSystem(
        sources, **_load_json(args.names), codes=_build_dataclass(Codes, args)
    )


def _parse_source(location: str, jdbc_options: Mapping[str, str]) -> str | Source:
    match location.split(":", 1):
        case ["csv", folder]:
            return CsvFolder(folder)
        case ["csv-lines", folder]:
            return CsvFolder(folder, multiline=False)
        case ["warehouse", database]:
            return CatalogSource(database)
        case ["jdbc", _]:
            return Database(location, jdbc_options)
        case _:
            return location
