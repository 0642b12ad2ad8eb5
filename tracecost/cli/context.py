"""Shared CLI helpers: command registration and the runtime context (Spark session and settings)."""

from __future__ import annotations

import dataclasses
import logging
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tracecost.errors import Refused
from tracecost.operators.retries import RetryPolicy
from tracecost.quality.settings import require_valid_rate_card, require_valid_rates
from tracecost.session import build_session
from tracecost.settings import FailureRates
from tracecost.sources.folder import TraceFolder
from tracecost.sources.settings_files import load_failure_rates, load_rate_card
from tracecost.sources.tables import Warehouse

log = logging.getLogger(__name__)

Argument = tuple[str, dict[str, Any]]


def argument(name: str, help_text: str, **kwargs: Any) -> Argument:
    return name, {"help": help_text, **kwargs}


SOURCE = argument("source", "Parquet file or folder to read")
TARGET = argument("target", "folder to write")
WAREHOUSE = argument("warehouse", "database of the catalog that holds the tables")
SEED = argument("--seed", "seed of the retry draws (default 42)", type=int, default=42)
EXPECTED_ROWS = argument("--expected-rows", "fail on any other row count", type=int)

_COMMON_ARGS = (
    argument(
        "--settings", "data folder with harness_rates, model_rates and model_prices"
    ),
    argument(
        "--failure-rates", "YAML file of rates and calibration, instead of --settings"
    ),
    argument("--rate-card", "YAML file of prices, instead of --settings"),
    argument("--location", "folder for the warehouse's files, if its database is new"),
    argument("--master", "Spark master; leave it out under spark-submit"),
    argument(
        "--conf", "Spark setting", action="append", default=[], metavar="KEY=VALUE"
    ),
    argument(
        "--rows", "rows to print of each result (default 50)", type=int, default=50
    ),
)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its handler's name and docstring."""

    run: Callable[[Context, Namespace], None]
    arguments: tuple[Argument, ...]


def command(*arguments: Argument) -> Callable[[Callable], Command]:
    return lambda handler: Command(handler, arguments)


def add_command(subparsers: Any, subcommand: Command) -> None:
    name = subcommand.run.__name__.replace("_", "-")
    summary = subcommand.run.__doc__
    parser = subparsers.add_parser(name, help=summary, description=summary)
    for flag, kwargs in (*subcommand.arguments, *_COMMON_ARGS):
        parser.add_argument(flag, **kwargs)
    parser.set_defaults(run=subcommand.run)


class Context:
    """The Spark session, settings and warehouse, lazily initialized from the CLI options."""

    def __init__(self, options: Namespace) -> None:
        self._options = options

    @cached_property
    def spark(self) -> SparkSession:
        conf = dict(setting.split("=", 1) for setting in self._options.conf)
        return build_session(self._options.master, conf)

    @cached_property
    def warehouse(self) -> Warehouse:
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            log.warning(
                "there is no metastore, so later commands will not find these tables"
            )
        return Warehouse(self.spark, self._options.warehouse, self._options.location)

    @property
    def has_rates(self) -> bool:
        return bool(self._options.failure_rates or self._options.settings)

    @cached_property
    def rates(self) -> FailureRates:
        if self._options.failure_rates:
            rates = load_failure_rates(self.spark, self._options.failure_rates)
        else:
            rates = self._folder("--failure-rates").rates
        require_valid_rates(rates)
        return rates

    @cached_property
    def card(self) -> DataFrame:
        if self._options.rate_card:
            rate_card = load_rate_card(self.spark, self._options.rate_card)
        else:
            rate_card = self._folder("--rate-card").card
        require_valid_rate_card(rate_card)
        return rate_card

    def _folder(self, alternative_flag: str) -> TraceFolder:
        if not self._options.settings:
            raise Refused(f"this command needs --settings or {alternative_flag}")
        return TraceFolder(self.spark, self._options.settings)

    def seeded(self, policy: RetryPolicy) -> RetryPolicy:
        draws = dataclasses.replace(policy.draws, seed=self._options.seed)
        return dataclasses.replace(policy, draws=draws)

    def show(self, title: str, df: DataFrame) -> None:
        print(title)
        df.show(self._options.rows, truncate=60)
