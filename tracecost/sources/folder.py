"""Readers for a data directory of trace and settings tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracecost.operators.pricing import price
from tracecost.operators.spans import flatten_spans
from tracecost.settings import FailureRates
from tracecost.sources import schemas
from tracecost.sources.files import read_sessions

SESSIONS = "agent_sessions"
ARRIVALS_TABLE = "session_arrivals"
CALLS_TABLE = "llm_calls"
ATTEMPTS_TABLE = "call_attempts"


class TraceFolder:
    """Typed access to the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = data_dir.rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def sessions(self, *call_fields: str) -> DataFrame:
        """Read accepted sessions, pruning spans to the fields needed for ``call_fields`` if given."""
        return read_sessions(self.spark, self.path(SESSIONS), call_fields or None)

    def arrivals(self, *call_fields: str) -> DataFrame:
        """Read unvalidated session arrivals, with the same pruning as `sessions`."""
        return read_sessions(
            self.spark,
            self.path(ARRIVALS_TABLE),
            call_fields or None,
            schemas.ARRIVALS_SCHEMA,
        )

    def session_calls(self, *call_fields: str) -> DataFrame:
        """Flatten the spans of accepted sessions into calls with the given columns."""
        return flatten_spans(self.sessions(*call_fields), call_fields)

    def arrival_calls(self, *call_fields: str) -> DataFrame:
        """Flatten the spans of session arrivals into calls with the given columns."""
        return flatten_spans(self.arrivals(*call_fields), call_fields)

    def calls(self) -> DataFrame:
        """Read the flattened real calls, without synthetic retries."""
        return self._read(CALLS_TABLE, schemas.CALLS_SCHEMA)

    def attempts(self) -> DataFrame:
        """Read the real and synthetic attempts, without costs."""
        return self._read(ATTEMPTS_TABLE, schemas.ATTEMPTS_SCHEMA)

    def priced_calls(self) -> DataFrame:
        """Return calls with their cost, keeping only models that have both standard prices."""
        return price(self.calls(), self.card)

    def priced_attempts(self) -> DataFrame:
        """Return attempts with their cost, keeping only models that have both standard prices."""
        return price(self.attempts(), self.card)

    @cached_property
    def rates(self) -> FailureRates:
        return FailureRates(
            self._read("harness_rates", schemas.HARNESS_RATES_SCHEMA),
            self._read("model_rates", schemas.MODEL_RATES_SCHEMA),
        )

    @cached_property
    def card(self) -> DataFrame:
        return self._read("model_prices", schemas.RATE_CARD_SCHEMA)

    @cached_property
    def price_changes(self) -> DataFrame:
        return self._read("price_changes", schemas.PRICE_CHANGES_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
