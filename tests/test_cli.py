"""Test the CLI end to end, chaining commands as a user would."""

import shlex

import pytest

from tests.made_up import arrival, make_call, make_retry, session, span, write_data_dir
from tracecost.cli import main
from tracecost.cli.inspection import ATTEMPT_REPORTS
from tracecost.overlap import run_concurrently
from tracecost.sources.files import read_stage


@pytest.fixture
def run(spark, tmp_path, warehouse, capsys):
    """Provide a function that runs a command, asserts its exit status and returns its output."""
    data_dir = write_data_dir(
        tmp_path / "data",
        sessions=[session("s1", [span("c1"), span("c2")])],
        arrivals=[
            arrival(1, "s2", [span("c3")]),
            arrival(2, None, [span("c4", "new")], shard="bad"),
        ],
        calls=[make_call("c1")],
        attempts=[make_call("c1"), make_retry("c1"), make_retry("alone", task_id="t2")],
    )
    placeholders = {
        "sessions": f"{data_dir}/agent_sessions.parquet",
        "arrivals": f"{data_dir}/session_arrivals.parquet",
        "calls": f"{data_dir}/llm_calls.parquet",
        "attempts": f"{data_dir}/call_attempts.parquet",
        "data": data_dir,
        "db": warehouse.database,
        "out": tmp_path / "out",
    }
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )

    def run_command(command: str, expected_status: int = 0) -> str:
        args = [arg.format(**placeholders) for arg in shlex.split(command)]
        assert (
            main([*args, "--settings", data_dir, "--conf", timezone_conf])
            == expected_status
        )
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_builds_warehouse_step_by_step(run):
    assert "no table" in run("build-attempts {db}", 1)
    assert "expected 9" in run("ingest-sessions {sessions} {db} --expected-rows 9", 1)
    assert "sessions: 1 rows" in run("ingest-sessions {sessions} {db}")
    assert "attempts: " in run("build-attempts {db}")
    assert "all_sessions_counted" in run("build-marts {db}")
    run("check-totals table:{db}.attempts table:{db}.cost_per_success_mart")
    run("check-retry-timing table:{db}.attempts")
    run("check-grain table:{db}.sessions --expected-rows 1")
    run("check-marts {db}")
    run("publish-view {db} finance_spend")
    run("build-catalog-tables {db}.sessions {db}_copy --location {out}")
    run("check-totals table:finance_spend table:{db}_copy.cost_per_success_mart")


def test_full_refresh_then_incremental_loads(run):
    assert "successful_calls" in run("refresh-warehouse {sessions} {db}")
    assert "graded: added" in run(
        "add-constraint {db} sessions graded 'success IS NOT NULL'"
    )
    assert "1 stored rows break" in run(
        "add-constraint {db} sessions scored 'score > 0'", 1
    )
    assert "session_id_not_null" in run("upsert-sessions {arrivals} {db}")
    assert "false" in run("append-sessions {arrivals} {db}")
    assert "calls: 4 rows" in run("merge-calls {arrivals} {db} --start-from {sessions}")
    assert "0.0036" in run(
        "fold-daily-costs {arrivals} {db} --start-from table:{db}.sessions"
    )
    assert "null_id" in run("quarantine-calls {arrivals} {db}")
    assert "graded: success IS NOT NULL" in run("show {db} sessions")


def test_apply_delivery_propagates_to_marts(run):
    assert "session_id_not_null" in run(
        "apply-delivery {arrivals} {db} --start-from {sessions}"
    )
    assert "c3_attempt_1" in run("show {db} attempts")
    run("check-marts {db}")


def test_file_stages_run_individually_and_as_pipeline(run):
    assert "sessions and calls by shard" in run("flatten {sessions} {out}/calls")
    run("check-conservation {sessions} {out}/calls")
    assert "drift by model" in run(
        "inject {out}/calls {out}/augmented --seed 7 --text-times"
    )
    resume_output = run("run-file-stages {sessions} {out} --resume")
    assert (
        "cost by model" in resume_output and "sessions and calls" not in resume_output
    )
    assert (
        "drift by model" in resume_output
    ), "the retries were drawn under another seed"
    assert "synthetic_pct" in run("price {attempts} {out}/priced")
    assert "c1_attempt_1" in run("report attempt_timeline {out}/final")


def test_reports_run_on_file_and_warehouse_attempts(run, spark, tmp_path, warehouse):
    run("run-file-stages {sessions} {out}")
    run("ingest-sessions {sessions} {db}")
    run("build-attempts {db}")
    for source in (
        str(tmp_path / "out" / "final"),
        f"table:{warehouse.database}.attempts",
    ):
        attempts_df = read_stage(spark, source)
        run_concurrently(
            spark, *(report(attempts_df).collect for report in ATTEMPT_REPORTS.values())
        )


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("check-coverage {arrivals}", "unpriced_model: 'new'"),
        ("check-costs {arrivals}", "cost_is_known"),
        ("check-grain {arrivals}", "null_keys: 1"),
        ("check-retry-timing {attempts}", "1 no_real_call"),
        ("inject {attempts} {out}", "not_injected_before"),
        ("flatten {out}/nowhere {out}", "PATH_NOT_FOUND"),
        ("build-marts {db} --attempts {attempts}", "all_sessions_counted"),
    ],
)
def test_failed_check_exits_nonzero_with_reason(run, line, reason):
    assert reason in run(line, 1).split("failed: ")[-1]


@pytest.mark.parametrize(
    ("line", "stored"),
    [
        ("stream-sessions {arrivals} {db} result --full-refresh", "s2"),
        ("stream-unique-sessions {arrivals} {db} result", "s2"),
        ("stream-attempts {arrivals} {db} result", "c3_attempt_1"),
        ("stream-daily-costs {attempts} {db} result", "0.0012"),
        ("stream-failure-alerts {calls} {db} result", "small"),
        ("stream-run-bursts {calls} {db} result --max-files 1", "r1"),
        ("stream-budget-alerts {attempts} {db} result --budget 0.002", "c1_attempt_1"),
        ("stream-retry-pairs {attempts} {db} result", "c1_attempt_0"),
    ],
)
def test_stream_commands_write_results(run, line, stored):
    run(line)
    assert stored in run("show {db} result")


def test_lists_and_runs_queries(run, spark, tmp_path):
    assert "cost_summary" in run("list-queries")
    assert "synthetic_pct" in run("query cost_summary {data}")
    run("query attempt_timeline {data} --output {out}")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
