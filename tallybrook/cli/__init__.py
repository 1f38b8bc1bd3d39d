"""Command-line interface. Each command is a function whose keyword-only parameters are options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from tallybrook.cli import batch, streams
from tallybrook.session import build_session
from tallybrook.streaming.runner import DEFAULT_TRIGGER, StreamJob

_EPILOG = """A table is given by its name in the catalog or, if it contains a slash, as the
folder of a Parquet table or store. Dates and times are in ISO 8601, UTC unless stated; spans of
time are in seconds. A batch limit counts the files of a folder, or the records of a broker."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, validating its options before starting Spark."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    mode = options.pop("mode", None)
    interval = options.pop("interval", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallybrook").setLevel(logging.INFO)

    job = command(
        build_session(f"tallybrook {_to_kebab_case(command.__name__)}"), **options
    )
    if mode == "run":
        job.run(interval)
    elif mode == "catch-up":
        job.catch_up()
    elif mode == "drain":
        job.drain()


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_CONVERTERS = {date: date.fromisoformat, datetime: instant, timedelta: seconds}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybrook", epilog=_EPILOG)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=summary,
            description=summary,
            epilog=_EPILOG,
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for parameter in signature.parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_argument_kwargs(parameter)
            )
    if signature.return_annotation is StreamJob:
        parser.add_argument(
            "--mode",
            choices=("run", "catch-up", "drain"),
            default="run",
            help="run until stopped (default); process the backlog and exit; "
            "or also close all open windows before exiting",
        )
        parser.add_argument(
            "--interval",
            type=seconds,
            default=DEFAULT_TRIGGER,
            help="time between batches",
        )


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if get_origin(arg_type) is Literal:
        kwargs = {"choices": get_args(arg_type)}
    else:
        kwargs = {"type": _CONVERTERS.get(arg_type, arg_type)}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
