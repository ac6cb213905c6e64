"""CLI that exposes each service and plan as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream import monitors, services
from tillstream.plans import (
    app_log,
    changes,
    daily_active,
    movies,
    orders,
    predictions,
    profiles,
    sales,
    traffic,
    whole_warehouse,
)
from tillstream.session import build_session, local_session
from tillstream.sources.topics import SourceOptions
from tillstream.streaming.progress import monitor_jobs

Command = Callable[..., object]

_PLAN_MODULES = (
    app_log,
    changes,
    daily_active,
    orders,
    whole_warehouse,
    sales,
    traffic,
    movies,
    predictions,
    profiles,
)


def discover_commands() -> Iterator[Command]:
    """Yield the public functions defined in the service, monitor and plan modules."""
    for module in (services, monitors, *_PLAN_MODULES):
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                yield member


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif parameter.annotation == SourceOptions:
        parser.add_argument(flag, type=json.loads, metavar="JSON")
    elif default is None:
        parser.add_argument(
            flag, type=int if parameter.annotation == int | None else str
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def build_parser(offered: Iterable[Command]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``offered``."""
    parser = argparse.ArgumentParser(
        prog="tillstream", description="An online shop's warehouse."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in offered:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to", help="write all rows to this new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None, offered: Sequence[Command] = ()) -> None:
    """Run a command. Save or show a DataFrame; print other results or batch progress as JSON."""
    parser = build_parser(offered or discover_commands())
    options = vars(parser.parse_args(argv))
    command, cores, save_to = (
        options.pop(name, None) for name in ("command", "local", "save_to")
    )
    spark = local_session(cores) if cores else build_session()
    try:
        result = command(spark, **options)
    except ValueError as exc:
        parser.error(str(exc))
    if isinstance(result, StreamingQuery):
        result = (result,)
    if isinstance(result, tuple):
        for report in monitor_jobs(*result):
            print(json.dumps(asdict(report)), flush=True)
    elif not isinstance(result, DataFrame):
        print(json.dumps(result, ensure_ascii=False))
    elif save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=40)
