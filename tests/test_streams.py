"""Test that streaming results are independent of file batching, arrival order and restarts."""

import os
import random
import shutil

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    arrival,
    timestamp_at,
    make_call,
    make_calls_df,
    fields_for_cost,
    make_retry,
    span,
    text,
    write_rows,
)
from tracecost.errors import Refused
from tracecost.operators.spans import flatten_spans
from tracecost.queries.support import sql_definition
from tracecost.sources import schemas
from tracecost.sources.settings_files import failure_rates
from tracecost.streaming import attempts, bursts, monitors, sessions
from tracecost.streaming.landing import LandingZone

SCHEMAS = {
    "arrivals": schemas.ARRIVALS_SCHEMA,
    "calls": schemas.CALLS_SCHEMA,
    "attempts": schemas.ATTEMPTS_SCHEMA,
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder, tmp_path):
    return LandingZone(
        spark, str(folder), str(tmp_path / "progress"), max_files_per_batch=1
    )


@pytest.fixture
def land(folder):
    def write_file(rows, schema):
        return write_rows(
            folder / f"{len(list(folder.iterdir()))}.parquet", rows, schema
        )

    return write_file


@pytest.fixture
def result(warehouse):
    return warehouse.table("result")


@pytest.fixture
def jobs(landing, warehouse, result, rates, card):
    side_table = warehouse.table("side")
    return {
        "stream_ingest_sessions": lambda: sessions.ingest_stream(landing, result),
        "stream_unique_sessions": lambda: sessions.deduplicate_sessions_stream(
            landing, result
        ),
        "stream_build_attempts": lambda: sessions.attempts_stream(
            landing, result, side_table, rates, card
        ),
        "stream_daily_cost_per_success": lambda: monitors.daily_cost_stream(
            landing, result, card
        ),
        "stream_failure_alerts": lambda: monitors.failure_alerts_stream(
            landing, result, rates
        ),
        "stream_run_bursts": lambda: bursts.run_bursts_stream(landing, result, card),
        "stream_budget_alerts": lambda: attempts.budget_alerts_stream(
            landing, result, side_table, card
        ),
        "stream_retry_pairing": lambda: attempts.retry_pairing_stream(
            landing, result, side_table
        ),
    }


def delete_last_commit(checkpoint_dir):
    """Delete the last commit to simulate a crash after a batch's writes, forcing a replay."""
    last_commit = max(checkpoint_dir.glob("**/commits/[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def test_ingestion_tracks_files_and_full_refresh_reprocesses_all(
    landing, land, folder, result
):
    assert sessions.ingest_stream(landing, result) == 0
    first_path = land(
        [arrival(n, f"s{n}", [span("a")]) for n in range(10)], schemas.ARRIVALS_SCHEMA
    )
    assert [sessions.ingest_stream(landing, result) for _ in range(2)] == [10, 10]
    assert_same_rows(result.read(), landing.spark.read.parquet(first_path))

    copy_path = shutil.copy(first_path, folder / "copy.parquet")
    os.utime(copy_path, (86_400, 86_400))
    assert sessions.ingest_stream(landing, result) == 20

    result.append_batch(landing.spark.range(1).toDF("stray"), "stray")
    assert sessions.ingest_stream(landing, result, full_refresh=True) == 20
    assert "stray" not in result.read().columns
    land([arrival(10, "s10")], schemas.ARRIVALS_SCHEMA)
    assert sessions.ingest_stream(landing, result) == 21
    assert len(list(folder.iterdir())) == 3


def test_schema_evolves_with_new_columns_and_span_fields(landing, land, result):
    pruned_schema = schemas.prune_span_schema(
        schemas.ARRIVALS_SCHEMA, ["call_id", "model"]
    )
    narrow_schema = StructType(
        [field for field in pruned_schema if field.name != "score"]
    )
    provider_spans = [span("a", attributes={"gen_ai.provider.name": "north"})]
    for arrival_id, schema in enumerate(
        (narrow_schema, schemas.ARRIVALS_SCHEMA, narrow_schema)
    ):
        land([arrival(arrival_id, "s", provider_spans, score=0.5)], schema)
        sessions.ingest_stream(landing, result)
    actual = collect_sorted_rows(
        flatten_spans(result.read()), "arrival_id", "score", "provider"
    )
    assert actual == [(0, None, None), (1, 0.5, "north"), (2, None, None)]


def test_column_added_during_stream_startup_is_preserved(
    landing, land, result, monkeypatch
):
    land(
        [arrival(0, "s")],
        StructType([f for f in schemas.ARRIVALS_SCHEMA if f.name != "score"]),
    )
    original_paths = LandingZone.paths

    def write_wider_file_then_list_paths(self):
        land([arrival(1, "s", score=0.5)], schemas.ARRIVALS_SCHEMA)
        return original_paths(self)

    monkeypatch.setattr(LandingZone, "paths", write_wider_file_then_list_paths)
    sessions.ingest_stream(landing, result)
    assert collect_sorted_rows(result.read(), "arrival_id", "score") == [
        (0, None),
        (1, 0.5),
    ]


def test_constraint_violation_fails_stream_with_constraint_name(landing, land, result):
    land([arrival(0, "s")], schemas.ARRIVALS_SCHEMA)
    sessions.ingest_stream(landing, result)
    result.keep_constraints({"named": "session_id IS NOT NULL"})
    land([arrival(1, None)], schemas.ARRIVALS_SCHEMA)
    with pytest.raises(Refused, match="1 rows break named"):
        sessions.ingest_stream(landing, result)
    assert result.read().count() == 1


def test_invalid_calls_are_quarantined_without_failing_stream(
    jobs, land, warehouse, result
):
    land(
        [arrival(1, None, [span("c1"), span("c2", "new"), span(None)])],
        schemas.ARRIVALS_SCHEMA,
    )
    jobs["stream_build_attempts"]()
    assert collect_sorted_rows(result.read(), "attempt_id") == [
        ("c1_attempt_0",),
        ("c1_attempt_1",),
    ]
    reasons = collect_sorted_rows(
        warehouse.table("side").read(), "span_index", "reject_reason"
    )
    assert reasons == [(1, "unpriced_model"), (2, "null_id")]


def test_incremental_run_does_not_read_old_source_or_table_files(
    landing, land, result, tmp_path
):
    land([arrival(0, "s")], schemas.ARRIVALS_SCHEMA)
    sessions.ingest_stream(landing, result)
    for path in tmp_path.rglob("*.parquet"):
        path.write_text("spoilt on purpose, so that opening this file fails")
    write_rows(
        tmp_path / "landing" / "new [1].parquet",
        [arrival(1, "s")],
        schemas.ARRIVALS_SCHEMA,
    )
    assert sessions.ingest_stream(landing, result) == 2


def test_monitors_use_no_state_store_and_cannot_resume_without_target_table(
    jobs, land, result, tmp_path
):
    land([make_call("a")], schemas.ATTEMPTS_SCHEMA)
    jobs["stream_daily_cost_per_success"]()
    assert not (tmp_path / "progress" / "state").exists()
    result.drop()
    land([make_call("b")], schemas.ATTEMPTS_SCHEMA)
    with pytest.raises(Refused, match="cannot be resumed"):
        jobs["stream_daily_cost_per_success"]()


def test_late_call_merges_two_bursts(jobs, land, result):
    land(
        [
            make_call("a"),
            make_call("c", start_time=text(3600)),
            make_call("d", run_id="r2"),
        ],
        schemas.CALLS_SCHEMA,
    )
    jobs["stream_run_bursts"]()
    assert result.read().count() == 3
    land(
        [
            make_call("b", start_time=text(1800)),
            make_call("e", start_time=text(5400.000001)),
        ],
        schemas.CALLS_SCHEMA,
    )
    jobs["stream_run_bursts"]()
    assert collect_sorted_rows(result.read(), "run_id", "last_start", "calls") == [
        ("r1", timestamp_at(3600), 3),
        ("r1", timestamp_at(5400.000001), 1),
        ("r2", timestamp_at(0), 1),
    ]


def test_late_attempts_trigger_update_and_retract_budget_alert(jobs, land, result):
    def ingest_and_collect_alerts(*rows):
        land(rows, schemas.ATTEMPTS_SCHEMA)
        jobs["stream_budget_alerts"]()
        return collect_sorted_rows(
            result.read(), "attempt_id", "attempt_no", "spent_usd"
        )

    ten_cent_calls = [
        make_call(f"c{n}", start_time=text(n), **fields_for_cost(0.1))
        for n in range(10)
    ]
    assert ingest_and_collect_alerts(*ten_cent_calls) == []
    assert ingest_and_collect_alerts(
        make_retry("c0", **fields_for_cost(0.75)), *ten_cent_calls
    ) == [("c2_attempt_1", 4, 1.05)]
    assert (
        ingest_and_collect_alerts(
            make_call("refund", start_time=text(days=-40), **fields_for_cost(-1))
        )
        == []
    )


def test_failure_alert_requires_min_calls_and_rate_above_margin(spark):
    counts_by_model = {
        "on the limit": (4, 20),
        "above": (5, 20),
        "few": (19, 19),
        "unrated": (20, 20),
    }
    rates = failure_rates(spark, {}, dict.fromkeys(list(counts_by_model)[:3], 0.15))
    rows = [
        make_call(f"c{n}", model=model, status_code=2 if n < failure_count else 1)
        for model, (failure_count, call_count) in counts_by_model.items()
        for n in range(call_count)
    ]
    window_counts_df = monitors.count_failures_by_window(make_calls_df(spark, rows))
    alerts_df = monitors.with_alerts(window_counts_df, rates).filter("is_alert")
    expected = [("above", timestamp_at(seconds)) for seconds in (-2700, -1800, -900, 0)]
    assert collect_sorted_rows(alerts_df, "model", "window_start") == expected
