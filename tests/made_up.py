"""Test data builders. All names, prices and messages are synthetic, including the invalid ones."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tracecost.sources import schemas
from tracecost.sources.frames import create_broadcastable_df
from tracecost.sources.schemas import (
    INPUT_PRICE_COL,
    LONG_INPUT_PRICE_COL,
    LONG_OUTPUT_PRICE_COL,
    OUTPUT_PRICE_COL,
)

NAN = float("nan")
EPOCH = datetime(2026, 3, 20, tzinfo=timezone.utc)

HARNESS_RATES = {"steady": 0.02, "shaky": 0.3, "it's {flaky}": 0.6, "never": 0.0}
MODEL_RATES = {
    "small": 0.1,
    "large": 0.35,
    "safe": 0.0,
    "free": 0.05,
    "half-priced": 0.1,
    "new": 0.1,
}
RATE_CARD = {
    "small": {
        "provider": "north",
        INPUT_PRICE_COL: 1.0,
        OUTPUT_PRICE_COL: 2.0,
        LONG_INPUT_PRICE_COL: 3.0,
    },
    "large": {
        "provider": "south",
        INPUT_PRICE_COL: 5.0,
        OUTPUT_PRICE_COL: 25.0,
        LONG_INPUT_PRICE_COL: 10.0,
        LONG_OUTPUT_PRICE_COL: 37.5,
    },
    "safe": {INPUT_PRICE_COL: 0.1303, OUTPUT_PRICE_COL: 0.3909},
    "free": {"provider": "north", INPUT_PRICE_COL: 0.0, OUTPUT_PRICE_COL: 0.0},
    "half-priced": {"provider": "north", INPUT_PRICE_COL: 1.0},
    "unrated": {"provider": "north", INPUT_PRICE_COL: 1.0, OUTPUT_PRICE_COL: 1.0},
}


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    return EPOCH + timedelta(days=days, seconds=seconds)


def text(seconds: float = 0, days: int = 0) -> str:
    return timestamp_at(seconds, days).isoformat()


def span(
    span_id, model="small", tokens=(1000, 100), status=1, attributes=None, **fields
) -> dict:
    return {
        "span_id": span_id,
        "start_time": text(),
        "end_time": text(1),
        "status": {"code": status},
        "attributes": {
            "gen_ai.request.model": model,
            "gen_ai.usage.input_tokens": tokens[0],
            "gen_ai.usage.output_tokens": tokens[1],
            **(attributes or {}),
        },
        **fields,
    }


def session(session_id, spans=(), **fields) -> dict:
    span_list = None if spans is None else list(spans)
    defaults = {"run_id": "r1", "harness": "shaky", "success": True, "shard": "0000"}
    return {"session_id": session_id, "spans": span_list, **defaults, **fields}


def arrival(arrival_id, session_id, spans=(), **fields) -> dict:
    defaults = {
        "arrival_id": arrival_id,
        "arrived_at": timestamp_at(arrival_id, days=1),
        "shard": "drop",
    }
    return session(session_id, spans, **{**defaults, **fields})


def make_call(call_id, **fields) -> dict:
    return {
        "call_id": call_id,
        "attempt_id": f"{call_id}_attempt_1",
        "task_id": "t1",
        "run_id": "r1",
        "start_time": text(),
        "end_time": text(30),
        "status_code": 1,
        "status_message": "",
        "model": "small",
        "provider": "north",
        "input_tokens": 1000.0,
        "output_tokens": 100.0,
        "input_message_length": 500,
        "output_message_length": 50,
        "has_tool_definitions": True,
        "harness": "shaky",
        "success": True,
        "shard": "0000",
        "is_synthetic_retry": False,
        **fields,
    }


def make_retry(call_id, **fields) -> dict:
    failure_fields = {
        "attempt_id": f"{call_id}_attempt_0",
        "is_synthetic_retry": True,
        "status_code": 2,
        "output_tokens": 0.0,
        "output_message_length": 0,
    }
    return {
        **make_call(call_id, start_time=text(-5), end_time=text(-2)),
        **fields,
        **failure_fields,
    }


def fields_for_cost(usd: float) -> dict:
    """Return token counts that make a call to the default model cost `usd`."""
    return {"input_tokens": float(round(usd * 1e6)), "output_tokens": 0.0}


def make_sessions_df(spark, rows) -> DataFrame:
    return create_broadcastable_df(spark, rows, schemas.SESSIONS_SCHEMA)


def make_arrivals_df(spark, rows) -> DataFrame:
    return create_broadcastable_df(spark, rows, schemas.ARRIVALS_SCHEMA)


def make_calls_df(spark, rows) -> DataFrame:
    return create_broadcastable_df(spark, rows, schemas.CALLS_SCHEMA)


def make_attempts_df(spark, rows) -> DataFrame:
    return create_broadcastable_df(spark, rows, schemas.ATTEMPTS_SCHEMA)


def write_rows(path: Path, rows, schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(
    data_dir: Path, sessions=(), arrivals=(), calls=(), attempts=(), changes=()
) -> str:
    """Write the given rows and the test rates and prices as Parquet, and return the directory."""
    harness_rates = [
        {"harness": name, "failure_rate": rate} for name, rate in HARNESS_RATES.items()
    ]
    model_rates = [
        {"model": name, "failure_rate": rate} for name, rate in MODEL_RATES.items()
    ]
    prices = [{"model": name, **entry} for name, entry in RATE_CARD.items()]
    for name, rows, schema in (
        ("agent_sessions", sessions, schemas.SESSIONS_SCHEMA),
        ("session_arrivals", arrivals, schemas.ARRIVALS_SCHEMA),
        ("llm_calls", calls, schemas.CALLS_SCHEMA),
        ("call_attempts", attempts, schemas.ATTEMPTS_SCHEMA),
        ("harness_rates", harness_rates, schemas.HARNESS_RATES_SCHEMA),
        ("model_rates", model_rates, schemas.MODEL_RATES_SCHEMA),
        ("model_prices", prices, schemas.RATE_CARD_SCHEMA),
        ("price_changes", changes, schemas.PRICE_CHANGES_SCHEMA),
    ):
        write_rows(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


VALID_MODELS = ("small", "large", "safe", "free")
INVALID_MODELS = ("half-priced", "new", "unrated", "Small", "small ", "")
INVALID_TIMESTAMPS = (
    None,
    "",
    "NaT",
    "2026-03-20",
    "2026-03-20T10:00:00",
    "2026-03-20 10:00:00Z",
    "2026-02-30T10:00:00Z",
    "2026-03-20T24:00:00Z",
    "2026-03-20T10:00:00.1234567Z",
    "2026-03-20T10:00:00Z\n",
)


def _make_tool_call(name) -> dict:
    return {"type": "tool_call", "name": name, "arguments": {"name": "nested"}}


RESPONSES = (
    None,
    "",
    "[]",
    '[{"parts": [{"type": "tool_call", "na',
    json.dumps([{"parts": [_make_tool_call("search")]}]) + " and more",
    json.dumps({"parts": [_make_tool_call("search")]}),
    json.dumps([{"parts": [{"type": "text", "name": "search", "content": "é😀"}]}]),
    json.dumps(
        [
            {
                "parts": [
                    _make_tool_call("search"),
                    _make_tool_call("édit"),
                    _make_tool_call("search"),
                ]
            },
            {"parts": [_make_tool_call("")]},
        ]
    ),
    json.dumps(
        [
            {
                "parts": [
                    "plain",
                    None,
                    _make_tool_call(7),
                    _make_tool_call(None),
                    _make_tool_call("Search"),
                ]
            },
            {"parts": None},
        ]
    ),
    '[{"parts": [{"type": "tool_call", "name": "twice", "arguments": {"x": 1, "x": 2}}]}]',
    "[{'parts': [{'type': 'tool_call', 'name': 'misquoted'}]}]",
)


class _EdgeCaseGenerator:
    """Generate random rows from few IDs, timestamps and amounts so ties and edge cases are common."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *edge_cases):
        return (
            self.pick(*edge_cases)
            if edge_cases and self.random.random() < 0.15
            else default
        )

    def instant(self, day: int) -> datetime:
        seconds = self.pick(0, 15, 60, 900, 1800, 3600, 5400, 86_399) + self.mostly(
            0, 1e-6, -1e-6
        )
        return timestamp_at(seconds + self.mostly(0, 7, 7.25, 59), day)

    def spell(self, timestamp: datetime, *invalid_values):
        tz = timezone(timedelta(minutes=self.mostly(0, 330, -480)))
        formatted = (
            timestamp.astimezone(tz)
            .isoformat()
            .replace("+00:00", self.pick("+00:00", "Z"))
        )
        return self.mostly(formatted, *invalid_values)

    def set_up(self) -> dict:
        return {
            "run_id": self.pick("hot", "hot", "r1", "r2", ""),
            "harness": self.pick(*HARNESS_RATES),
            "benchmark": self.pick("desk", "Desk ", "café", None),
            "success": self.pick(True, True, False, None),
            "agent_cost": self.mostly(
                self.random.uniform(0.1, 3), None, NAN, 0.0, -1.0
            ),
            "execution_time": self.mostly(5000.0, None, NAN, 0.0, -2.0),
            "shard": self.pick("0000", "0000", "007", "a/b=c%20 d", ""),
        }

    def span(self, span_ids: list, day: int, model: str, dirty: bool):
        start = self.instant(day)
        model = self.mostly(model, *VALID_MODELS, *(None, *INVALID_MODELS) * dirty)
        edge_case_counts = (None, 0, *(-300, -3000) * dirty)
        row = span(
            self.mostly(self.pick(*span_ids), *[None] * dirty),
            self.mostly(model, "", None),
            (
                self.mostly(self.pick(900, 200_000, 200_001), *edge_case_counts),
                self.mostly(self.pick(100, 1000, 1024), *edge_case_counts),
            ),
            self.pick(1, 1, 1, 2, 0, None),
            {
                "gen_ai.response.model": model,
                "gen_ai.provider.name": self.pick("north", None),
                "gen_ai.request.max_tokens": self.pick(1024, 100, None),
                "gen_ai.input.messages": self.pick(None, "", "é😀"),
                "gen_ai.output.messages": self.pick(*RESPONSES),
                "gen_ai.tool.definitions": self.pick(None, "", "[]"),
                "gen_ai.response.finish_reasons": self.pick(
                    None,
                    [],
                    [None],
                    ["stop"],
                    ["STOP", "stop"],
                    ["Length", " stop", None],
                ),
            },
            parent_span_id=self.mostly(self.pick(*span_ids), None, "absent"),
            start_time=self.spell(start, *INVALID_TIMESTAMPS * dirty),
            end_time=self.spell(
                start + timedelta(seconds=self.pick(-1, 0, 20)), *INVALID_TIMESTAMPS
            ),
        )
        return self.mostly(row, None, *[{}] * dirty)

    def session(self, index: int, dirty: bool) -> dict:
        n_spans = self.pick(0, 1, 2, 6, 25)
        day = self.pick(0, 1, 5)
        model = self.pick(*VALID_MODELS)
        span_ids = [f"é{index // 2}-{'x' * (n % 12)}{n}" for n in range(2 * n_spans)]
        spans = [self.span(span_ids, day, model, dirty) for _ in range(n_spans)]
        return session(
            f"s{index}",
            self.mostly(spans, None),
            schema_version=self.pick("1.0", "0.9", None),
            benchmark_subset=self.pick("core", None),
            benchmark_cost=self.pick(0.5, None),
            score=self.pick(0.0, 1.0, None),
            **self.set_up(),
        )

    def arrival(self, index: int) -> dict:
        row = self.session(self.random.randrange(40, 90), dirty=True)
        row.update(arrival_id=index, arrived_at=self.instant(self.pick(1, 2, 6)))
        row["shard"] += str(index % 5)
        invalid_keys = self.mostly(
            {}, {"session_id": None}, {"run_id": None}, {"session_id": ""}
        )
        return {
            **row,
            **invalid_keys,
            **self.mostly({}, {"harness": None}, {"harness": "Shaky"}),
        }

    def task(self, index: int, n_calls: int) -> list[dict]:
        task_fields = self.set_up()
        model = self.pick(*VALID_MODELS)
        day = self.random.randrange(16)
        rows = []
        for n in range(n_calls):
            start = self.instant(day + self.mostly(0, 1))
            end = start + timedelta(seconds=self.pick(-1, 0, 15, 60, 2000, 90_000))
            fields = {
                **self.mostly(
                    task_fields, self.set_up(), {**task_fields, "run_id": None}
                ),
                "task_id": f"{'Té'[index % 2]}{index}",
                "model": self.mostly(model, *VALID_MODELS, *INVALID_MODELS),
                "provider": self.pick("north", "north", "south", None),
                "input_tokens": self.mostly(
                    self.pick(1e3, 2e5, 2e5, 5e5), None, NAN, 0.0, -4e5
                ),
                "input_message_length": self.pick(0, 9, 10, 99_999, -1),
                "has_tool_definitions": self.pick(True, False),
            }
            real_call = make_call(
                f"{self.pick('c', 'C', '😀', 'ｃ')}{index}-{n}",
                start_time=self.spell(start, *INVALID_TIMESTAMPS),
                end_time=self.spell(end, *INVALID_TIMESTAMPS),
                status_code=self.pick(1, 1, 1, 2, 0, None),
                output_tokens=self.mostly(self.pick(0.0, 0.0, 333.0), None, NAN),
                **fields,
            )
            lead_seconds = self.pick(3, 15, 15.000001, -15, -16)
            gap_seconds = self.pick(1, 1, 0, -1)
            failed_attempt = make_retry(
                real_call["call_id"],
                start_time=self.spell(
                    start - timedelta(seconds=lead_seconds), *INVALID_TIMESTAMPS
                ),
                end_time=self.spell(
                    start - timedelta(seconds=gap_seconds), *INVALID_TIMESTAMPS
                ),
                error_type=self.pick("timeout", "rate_limit", None),
                **fields,
            )
            rows += [real_call] * self.mostly(1, 0, 2, 3) + [
                failed_attempt
            ] * self.pick(0, 0, 0, 1, 2)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate dirty rows for `write_data_dir`, skewed so one task has about a third of the calls."""
    generator = _EdgeCaseGenerator(seed)
    task_sizes = [250] + [generator.pick(1, 1, 2, 3, 12) for _ in range(130)]
    attempts = [
        row
        for index, n_calls in enumerate(task_sizes)
        for row in generator.task(index, n_calls)
    ]
    generator.random.shuffle(attempts)
    calls = [row for row in attempts if not row["is_synthetic_retry"]]
    null_overrides = {
        row["call_id"]: generator.mostly({}, {"harness": None}, {"model": None})
        for row in attempts
    }
    changes = [
        {
            "change_id": index,
            "model": generator.pick("small", "large", "half-priced", "new"),
            "effective_from": timestamp_at(days=generator.pick(2, 2, 9, 400)),
            INPUT_PRICE_COL: generator.mostly(generator.pick(0.5, 1.2345), None),
            OUTPUT_PRICE_COL: generator.mostly(generator.pick(0.0, 7.0001), None),
        }
        for index in range(14)
    ]
    return {
        "sessions": [generator.session(index, dirty=False) for index in range(60)],
        "arrivals": [generator.arrival(index) for index in range(80)],
        "calls": [{**row, **null_overrides[row["call_id"]]} for row in calls],
        "attempts": attempts,
        "changes": changes,
    }
