"""CLI entry point: ``python -m tracecost COMMAND``. Exits with status 1 if validation fails."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tracecost.cli import batch, checks, inspection, streams
from tracecost.cli.context import Context, add_command
from tracecost.errors import Refused


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tracecost", description="Cost analytics over agent traces."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for module in (batch, streams, checks, inspection):
        for command in module.COMMANDS:
            add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tracecost").setLevel(logging.INFO)
    try:
        options.run(Context(options), options)
    except (Refused, FileNotFoundError, AnalysisException) as exc:
        print(f"failed: {exc}", file=sys.stderr)
        return 1
    return 0
