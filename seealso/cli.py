"""Command-line interface: ``python -m seealso JOB --input FOLDER [--output FOLDER] [options]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from seealso.jobs import Job, discover_jobs
from seealso.session import build_session
from seealso.settings import DateWindow, WhitelistRules
from seealso.sources.database import Database
from seealso.streaming.feed import TriggerOptions

_TYPE_PARSERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
# Settings classes that expand to one option per field, mapped to their option name format.
_OPTION_GROUP_FORMATS = {
    WhitelistRules: "{}",
    DateWindow: "{}_date",
    TriggerOptions: "{}",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seealso").setLevel(logging.INFO)

    result = args.job(build_session(args.master), args.input, **_build_job_kwargs(args))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seealso", description="Related articles for a wiki."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output", required=True, help="folder of the stored tables"
            )
        subparser.add_argument(
            "--result", help="new folder for the returned rows (default: preview)"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless the launcher names one"
        )
        for param_name, param_type, default in _get_keyword_params(job):
            _add_option(subparser, param_name, param_type, default)
    return parser


def _get_keyword_params(job: Job) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each keyword-only parameter of a job."""
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        (parameter.name, _unwrap_optional(parameter.annotation), parameter.default)
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _unwrap_optional(annotation: Any) -> Any:
    return (
        typing.get_args(annotation)[0]
        if isinstance(annotation, types.UnionType)
        else annotation
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": default, "help": "(%(default)s)"}
    if param_type in _OPTION_GROUP_FORMATS:
        for field, field_type in typing.get_type_hints(param_type).items():
            option = _OPTION_GROUP_FORMATS[param_type].format(field)
            _add_option(
                parser, option, _unwrap_optional(field_type), getattr(default, field)
            )
    elif param_type is Database:
        parser.add_argument(
            flag, type=_load_database_config, help="TOML file of connection settings"
        )
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif typing.get_origin(param_type) in (Sequence, tuple):
        parser.add_argument(
            flag,
            type=_TYPE_PARSERS[typing.get_args(param_type)[0]],
            nargs="*",
            **common_kwargs,
        )
    elif param_type in _TYPE_PARSERS:
        parser.add_argument(flag, type=_TYPE_PARSERS[param_type], **common_kwargs)


def _build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    parsed = {k: tuple(v) if isinstance(v, list) else v for k, v in vars(args).items()}
    kwargs = {"output_dir": parsed["output"]} if "output" in parsed else {}
    for name, param_type, default in _get_keyword_params(args.job):
        if param_type in _OPTION_GROUP_FORMATS:
            fields = typing.get_type_hints(param_type)
            kwargs[name] = param_type(
                *(
                    parsed[_OPTION_GROUP_FORMATS[param_type].format(field)]
                    for field in fields
                )
            )
        else:
            kwargs[name] = parsed.get(name, default)
    return kwargs


def _load_database_config(path: str) -> Database:
    """Load connection settings from a TOML file, which keeps passwords out of the process list."""
    return Database(**tomllib.loads(Path(path).read_text()))
