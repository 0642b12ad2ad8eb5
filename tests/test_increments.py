"""Test that incremental loads are idempotent, independent of batching and recover from failures."""

import re

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import (
    arrival,
    make_arrivals_df,
    session,
    make_sessions_df,
    span,
    text,
)
from tracecost import names
from tracecost.functions.spans import span_count
from tracecost.operators.retries import priced_attempts
from tracecost.operators.spans import extract_calls
from tracecost.plans import increments
from tracecost.plans.deliveries import IncrementalWarehouse
from tracecost.plans.ingest import ingest_sessions
from tracecost.plans.marts import MARTS
from tracecost.quality.screening import ACCEPTED, DEFAULT_REJECT_REASONS, validate_calls
from tracecost.queries.support import sql_definition
from tracecost.sources.folder import SESSIONS, TraceFolder
from tracecost.sources.versions import deduplicate_arrival_keys, get_full_arrival_rows


@pytest.fixture
def data(spark, awkward_dir):
    return TraceFolder(spark, awkward_dir)


@pytest.fixture
def deliveries(data):
    """Split the arrivals into an early and a late batch by arrival time."""
    is_early = f"arrived_at < TIMESTAMP '{text(days=2, seconds=1000)}'"
    return data.arrivals().filter(is_early), data.arrivals().filter(f"NOT {is_early}")


def test_incremental_merge_is_idempotent_and_recovers_from_failure(
    data, deliveries, warehouse, stop_before_publishing
):
    table, (early, late) = warehouse.table(names.CALLS), deliveries
    increments.initialize_calls_table(table, data.sessions())
    original_files = set(table.read().inputFiles())
    stop_before_publishing(names.CALLS)
    with pytest.raises(OSError, match="stopped"):
        increments.merge_new_calls(table, early)
    for batch in (early, late, data.arrivals()):
        increments.merge_new_calls(table, batch)

    expected = run_sql(sql_definition("merge_new_calls"), data.folder)
    assert_same_rows(table.read().select(expected.column_names), expected)
    assert original_files <= set(table.read().inputFiles())


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "latest first"])
def test_upsert_is_idempotent_and_order_independent(data, deliveries, warehouse, step):
    ingest_sessions(warehouse, data.path(SESSIONS), data.rates.harnesses)
    table = warehouse.table(names.SESSIONS)
    for batch in (*deliveries[::step], data.arrivals()):
        increments.upsert_sessions(table, batch)

    expected = run_sql(sql_definition("upsert_sessions"), data.folder)
    actual = (
        table.read()
        .withColumn("span_count", span_count())
        .fillna({"row_state": "kept"})
    )
    assert_same_rows(actual.select(expected.column_names), expected)


def test_upsert_reports_rejected_rows_and_leaves_table_unchanged_on_failure(
    spark, warehouse, stop_before_publishing
):
    table = warehouse.table(names.SESSIONS)
    table.replace(
        make_sessions_df(spark, [session("s1")]), obeying={"has_run": "run_id <> ''"}
    )
    rows = [
        arrival(1, "s1", success=None),
        arrival(2, "s1", run_id=None),
        arrival(3, None),
    ]
    stop_before_publishing(names.SESSIONS)
    with pytest.raises(OSError, match="stopped"):
        increments.upsert_sessions(table, make_arrivals_df(spark, rows))
    assert collect_sorted_rows(table.read(), "session_id", "success") == [("s1", True)]

    rejected = increments.upsert_sessions(table, make_arrivals_df(spark, rows))
    assert collect_sorted_rows(table.read(), "session_id", "success") == [("s1", None)]
    reasons = collect_sorted_rows(rejected, "arrival_id", "broken_rules")
    assert reasons == [(2, ["has_run"]), (3, ["session_id_not_null"])]
    assert (
        collect_sorted_rows(
            table.beside(names.REJECTED_SUFFIX).read(), "arrival_id", "broken_rules"
        )
        == reasons
    )


def test_upsert_does_not_rewrite_existing_files_or_sort_spans(data, warehouse, capsys):
    table = warehouse.table(names.SESSIONS)
    table.replace(data.sessions())
    original_files = set(table.read().inputFiles())
    increments.upsert_sessions(table, data.arrivals())
    assert original_files < set(table.read().inputFiles())

    get_full_arrival_rows(
        data.arrivals(), deduplicate_arrival_keys(data.arrivals(), latest=True)
    ).explain()
    assert not re.search("Sort|Exchange hash", capsys.readouterr().out)


def test_upsert_deduplicates_repeated_arrivals(spark, warehouse):
    table = warehouse.table(names.SESSIONS)
    increments.upsert_sessions(
        table, make_arrivals_df(spark, [arrival(1, "a"), *[arrival(2, "b")] * 3])
    )
    assert collect_sorted_rows(table.read(), "session_id", "arrival_id") == [
        ("a", 1),
        ("b", 2),
    ]


@pytest.mark.parametrize("stopped_at", [names.ATTEMPTS, names.MART_SUBTOTALS])
def test_batches_in_any_order_match_full_rebuild_after_failure(
    data, deliveries, warehouse, stop_before_publishing, stopped_at
):
    incremental, (early, late) = (
        IncrementalWarehouse(warehouse, data.rates, data.card),
        deliveries,
    )
    first_batch, second_batch = (
        (early, late) if stopped_at == names.ATTEMPTS else (late, data.arrivals())
    )
    incremental.start(data.sessions())
    stop_before_publishing(stopped_at)
    with pytest.raises(OSError, match="stopped"):
        incremental.apply(first_batch)
    incremental.apply(second_batch)

    calls = extract_calls(warehouse.table(names.SESSIONS).read())
    valid_calls = validate_calls(
        calls, data.rates, data.card, DEFAULT_REJECT_REASONS
    ).filter(ACCEPTED)
    rebuilt = priced_attempts(valid_calls.select(calls.columns), data.rates, data.card)
    assert_same_rows(
        warehouse.table(names.ATTEMPTS).read().select(rebuilt.columns), rebuilt
    )
    for name, build in MARTS.items():
        assert_same_rows(warehouse.table(name).read(), build(rebuilt))


@pytest.mark.parametrize("stopped_at", [names.COUNTED_SESSIONS, names.DAILY_COSTS])
def test_daily_costs_update_does_not_double_count_sessions(
    data, deliveries, warehouse, stop_before_publishing, stopped_at
):
    daily_costs, (early, late) = increments.DailyCosts(warehouse, data.card), deliveries
    daily_costs.start(data.sessions())
    stop_before_publishing(stopped_at)
    with pytest.raises(OSError, match="stopped"):
        daily_costs.fold_in(early)
    for batch in (early, early.union(late)):
        daily_costs.fold_in(batch)
    assert_same_rows(
        daily_costs.read(),
        run_sql(sql_definition("incremental_daily_costs"), data.folder),
    )


def test_daily_costs_update_completes_interrupted_rebuild(
    spark, warehouse, card, stop_before_publishing
):
    daily_costs = increments.DailyCosts(warehouse, card)
    daily_costs.start(make_sessions_df(spark, [session("old", [span("a", "large")])]))
    stop_before_publishing(names.DAILY_COSTS)
    with pytest.raises(OSError, match="stopped"):
        daily_costs.start(make_sessions_df(spark, [session("new", [span("b")])]))
    daily_costs.fold_in(make_arrivals_df(spark, [arrival(1, "late", [span("c")])]))
    assert collect_sorted_rows(daily_costs.read(), "model", "calls", "added_calls") == [
        ("small", 2, 1)
    ]


def test_daily_costs_update_rewrites_only_affected_dates(spark, warehouse, card):
    daily_costs = increments.DailyCosts(warehouse, card)
    table = warehouse.table(names.DAILY_COSTS)
    history = [
        session(f"s{day}", [span("a", start_time=text(days=day))]) for day in range(3)
    ]
    daily_costs.start(make_sessions_df(spark, history))
    original_files = set(table.read().inputFiles())
    batch = [arrival(1, "late", [span("b")]), arrival(2, "s1", [span("c")])]
    daily_costs.fold_in(make_arrivals_df(spark, batch))
    assert collect_sorted_rows(
        daily_costs.read(), "day(call_date)", "calls", "added_calls"
    ) == [
        (20, 2, 1),
        (21, 1, 0),
        (22, 1, 0),
    ]
    assert len(original_files & set(table.read().inputFiles())) == 2
