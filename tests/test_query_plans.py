"""Tests for the query plan properties that determine performance at scale."""

import re

import pytest

from tests.compare import assert_same_rows
from tracecost.operators import lookups
from tracecost.operators.marts import cost_anomalies, cost_per_success
from tracecost.operators.retries import priced_attempts
from tracecost.operators.slices import SLICE
from tracecost.operators.spans import LIGHT_FIELDS, extract_calls
from tracecost.quality.coverage import find_unmapped_keys
from tracecost.queries import checks, retries, spending, timing
from tracecost.queries.catalog import QUERIES
from tracecost.sources.folder import TraceFolder

REPORT_MODULES = {module.__name__ for module in (checks, retries, spending, timing)}
REPORT_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ in REPORT_MODULES
]


@pytest.fixture
def data(spark, data_root):
    """Return a TraceFolder with automatic broadcast joins disabled to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return TraceFolder(session, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange .*", plan)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_python_udfs_cross_joins_and_payload_reads(data, plan_of, name):
    plan = plan_of(QUERIES[name](data.spark, data.folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert ("MapInArrow" in plan) == (name == "span_subtree_costs")
    assert ("gen_ai.output.messages" in plan) == (name == "tool_call_spend")
    assert not re.search("gen_ai.input.messages|gen_ai.tool.definitions", plan)


def test_priced_attempts_scans_sessions_once_without_shuffle(data, plan_of):
    calls_df = extract_calls(data.sessions(*LIGHT_FIELDS))
    plan = plan_of(priced_attempts(calls_df, data.rates, data.card))
    assert find_shuffles(plan) == []
    assert plan.count("agent_sessions.parquet") == 1


def test_cost_per_success_reads_six_columns_and_shuffles_only_partial_sums(
    data, plan_of
):
    plan = plan_of(cost_per_success(data.priced_attempts()))
    (read_schema,) = re.findall(r"call_attempts.*ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 6
    assert len(find_shuffles(plan)) == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_sum", plan)


def test_coverage_check_reads_only_key_columns(data, plan_of):
    plan = plan_of(find_unmapped_keys(data.calls(), data.rates, data.card))
    assert re.search(
        r"llm_calls.*ReadSchema: struct<model:string,harness:string>", plan
    )


def test_start_times_are_parsed_once(data, plan_of):
    assert plan_of(cost_anomalies(data.priced_attempts())).count("RLIKE") == 1


def test_lookup_tables_over_size_limit_are_not_broadcast(data, plan_of, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of(data.priced_attempts())


def test_span_subtree_costs_uses_join_for_large_rate_card(
    spark, awkward_dir, plan_of, monkeypatch
):
    subquery_df = spending.span_subtree_costs(spark, awkward_dir)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    joined_df = spending.span_subtree_costs(spark, awkward_dir)
    assert "Subquery" in plan_of(subquery_df) and "Subquery" not in plan_of(joined_df)
    assert_same_rows(joined_df, subquery_df)


def test_costliest_tasks_applies_limit_before_shuffle(data, plan_of):
    plan = plan_of(spending.costliest_tasks(data.spark, data.folder))
    assert re.search("WindowGroupLimit.*10, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "attempt_timeline",
        "run_spend_curve",
        "failure_streaks",
        "session_wall_clock",
        "provider_load_peaks",
    ],
)
class TestOrderedReports:
    def test_single_shuffle_without_hot_keys(self, data, plan_of, name):
        assert len(find_shuffles(plan_of(QUERIES[name](data.spark, data.folder)))) == 1

    def test_windows_use_slices_with_hot_keys(
        self, spark, awkward_dir, tiny_slices, plan_of, name
    ):
        windows = re.findall(r"\bWindow .*", plan_of(QUERIES[name](spark, awkward_dir)))
        assert windows and all(SLICE in window for window in windows)
