"""Command-line interface. Each command is a function whose keyword-only parameters define its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from tickloom.cli import batch, streams
from tickloom.cli.options import OPTIONS
from tickloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters without a default become required options."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Batch and streaming jobs for price series."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                option = dict(OPTIONS[name])
                is_required = parameter.default is parameter.empty
                if not is_required and parameter.default:
                    option["help"] += f" (default: {parameter.default})"
                flag = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    flag, required=is_required, default=argparse.SUPPRESS, **option
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it starts a streaming query, wait for the query to terminate."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    command = options.pop("command")
    result = command(build_session(f"tickloom {command.__name__}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
