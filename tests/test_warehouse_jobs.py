"""Test that warehouse jobs are idempotent and preserve existing tables when validation fails."""

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    HARNESS_RATES,
    MODEL_RATES,
    arrival,
    make_arrivals_df,
    make_attempts_df,
    make_call,
    session,
    make_sessions_df,
    span,
    write_data_dir,
    write_rows,
)
from tracecost import names
from tracecost.errors import Refused
from tracecost.functions.spans import REQUEST_MODEL_OVERRIDES, NULLABLE_LENGTH_OVERRIDES
from tracecost.plans.attempts import build_attempts, quarantine_bad_calls
from tracecost.plans.ingest import (
    guarded_append,
    ingest_sessions,
    store_known_harnesses,
)
from tracecost.plans.marts import (
    ANALYST_COLUMNS,
    price_for_marts,
    publish_analyst_view,
    store_marts,
)
from tracecost.plans.refresh import build_catalog_tables, refresh_warehouse
from tracecost.queries.catalog import QUERIES
from tracecost.settings import Calibration
from tracecost.sources import schemas
from tracecost.sources.settings_files import failure_rates
from tracecost.sources.tables import Table

# With the test failure rates, call c1 gets a synthetic retry.
VALID_SESSIONS = [session("s1", [span("c1"), None]), session("s2", None)]


@pytest.fixture
def source(tmp_path):
    def write_sessions(name, rows):
        return write_rows(
            tmp_path / name / "0000.parquet", rows, schemas.SESSIONS_SCHEMA
        )

    return write_sessions


def test_ingest_stores_raw_rows_unchanged_and_is_idempotent(
    spark, data_root, warehouse
):
    path = str(data_root / "sf0.001" / "agent_sessions.parquet")
    harnesses_df = spark.read.parquet(
        str(data_root / "sf0.001" / "harness_rates.parquet")
    )
    counts = [ingest_sessions(warehouse, path, harnesses_df) for _ in range(2)]
    table = warehouse.table(names.SESSIONS)
    raw_df = spark.read.parquet(path)
    assert counts == [raw_df.count()] * 2
    assert_same_rows(table.read(), raw_df)
    expected_constraints = [
        "session_id_not_null",
        "run_id_not_null",
        "harness_known_value",
    ]
    assert list(table.constraints) == expected_constraints


@pytest.mark.parametrize(
    ("fault", "rule"),
    [
        ({"session_id": None}, "session_id_not_null"),
        ({"run_id": None}, "run_id_not_null"),
        ({"harness": None}, "harness_known_value"),
        ({"harness": "shaky "}, "harness_known_value"),
    ],
)
def test_invalid_session_fails_load_before_any_write(
    warehouse, writes_to, source, rates, fault, rule
):
    ingest_sessions(warehouse, source("good", VALID_SESSIONS), rates.harnesses)
    with pytest.raises(Refused, match=rule):
        ingest_sessions(
            warehouse,
            source("bad", [*VALID_SESSIONS, session("s3") | fault]),
            rates.harnesses,
        )
    table = warehouse.table(names.SESSIONS)
    assert (table.read().count(), writes_to(names.SESSIONS)) == (2, 1)


def test_harness_lookup_supports_large_lists_and_applies_updates_immediately(
    spark, warehouse, source
):
    harnesses_df = spark.range(10_001).selectExpr("concat('h', id) AS harness")
    assert (
        ingest_sessions(
            warehouse, source("good", [session("s", harness="h10000")]), harnesses_df
        )
        == 1
    )
    table = warehouse.table(names.SESSIONS)
    arrivals_df = make_arrivals_df(spark, [arrival(1, "t", harness="new")])
    assert collect_sorted_rows(guarded_append(table, arrivals_df), "accepted") == [
        (False,)
    ]
    store_known_harnesses(warehouse, harnesses_df.union(arrivals_df.select("harness")))
    assert collect_sorted_rows(guarded_append(table, arrivals_df), "accepted") == [
        (True,)
    ]


def test_load_with_unexpected_row_count_is_not_published(warehouse, source, rates):
    with pytest.raises(Refused, match="found 2 rows, expected 3"):
        ingest_sessions(
            warehouse, source("good", VALID_SESSIONS), rates.harnesses, expected_rows=3
        )
    assert not warehouse.table(names.SESSIONS).exists()


def test_failed_validation_preserves_attempts_and_audit_tables(
    spark, warehouse, writes_to, rates, card
):
    sessions, attempts, audit = map(
        warehouse.table, (names.SESSIONS, names.ATTEMPTS, names.AUDIT)
    )
    sessions.replace(make_sessions_df(spark, VALID_SESSIONS))
    assert build_attempts(warehouse, rates, card, expected_rows=2) == 2
    assert collect_sorted_rows(audit.read(), "call_id", "hash_uniform") == [
        ("c1", 0.205842)
    ]
    retained_columns = {
        "status_message",
        "model_request",
        "model_response",
        "input_message_length",
    }
    assert retained_columns | {"has_tool_definitions"} <= set(attempts.read().columns)

    no_buffer = Calibration(retry_buffer_seconds=(0, 0))
    with pytest.raises(Refused, match="retry_ends_before_call"):
        build_attempts(
            warehouse, failure_rates(spark, HARNESS_RATES, MODEL_RATES, no_buffer), card
        )
    for bad_span, message in (
        (span("c2", "unrated"), "unrated_model: 'unrated'"),
        (span("c2", "half-priced"), "incompletely_priced_model: 'half-priced'"),
        (span(None), "call_id_not_null"),
        (span("c1", start_time="soon"), "retry_has_times"),
    ):
        sessions.replace(
            make_sessions_df(spark, [*VALID_SESSIONS, session("s3", [bad_span])])
        )
        with pytest.raises(Refused, match=message):
            build_attempts(warehouse, rates, card)
    assert writes_to(names.ATTEMPTS) == writes_to(names.AUDIT) == 1
    published_folders = (attempts.folder, audit.folder)

    sessions.replace(make_sessions_df(spark, VALID_SESSIONS))
    with pytest.raises(Refused, match="expected 5"):
        build_attempts(warehouse, rates, card, expected_rows=5)
    assert (attempts.folder, audit.folder) == published_folders


def test_field_overrides_apply_to_validation_and_output(spark, warehouse, rates, card):
    response_model_span = span(
        "a", "", (1000, None), attributes={"gen_ai.response.model": "small"}
    )
    rows = [session("s1", [response_model_span], harness="never")]
    warehouse.table(names.SESSIONS).replace(make_sessions_df(spark, rows))
    with pytest.raises(Refused, match="unrated_model: ''"):
        build_attempts(warehouse, rates, card, overrides=REQUEST_MODEL_OVERRIDES)
    build_attempts(
        warehouse, rates, card, overrides=NULLABLE_LENGTH_OVERRIDES, fill_missing=False
    )
    attempts_df = warehouse.table(names.ATTEMPTS).read()
    assert collect_sorted_rows(
        attempts_df, "input_message_length", "execution_cost_usd"
    ) == [(None, None)]


def test_refresh_retries_stage_once_and_restart_creates_no_duplicates(
    warehouse, source, rates, card, stop_before_publishing
):
    path = source("good", VALID_SESSIONS)
    mart = warehouse.table(names.COST_MART)
    stop_before_publishing(names.ATTEMPTS)
    stop_before_publishing(names.ATTEMPTS)
    with pytest.raises(OSError, match="stopped"):
        refresh_warehouse(warehouse, path, rates, card)
    assert not mart.exists()

    stop_before_publishing(names.SESSIONS)
    refresh_warehouse(warehouse, path, rates, card)
    assert collect_sorted_rows(mart.read(), "total_calls", "total_cost_usd") == [
        (2, 0.0022)
    ]


def test_stale_mart_fails_refresh(warehouse, source, rates, card, monkeypatch):
    refresh_warehouse(warehouse, source("good", VALID_SESSIONS), rates, card)
    original_replace = Table.replace

    def replace_unless_anomaly_mart(table, df, **kwargs):
        if not table.name.endswith(names.ANOMALY_MART):
            original_replace(table, df, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_unless_anomaly_mart)
    updated_path = source(
        "more", [*VALID_SESSIONS, session("s3", [span("a", "large")], harness="never")]
    )
    with pytest.raises(
        Refused, match="cost_anomalies_mart differs .* in 1 groups, by -0.0075"
    ):
        refresh_warehouse(warehouse, updated_path, rates, card)


def test_builds_queryable_catalog_tables_from_user_table(spark, warehouse, rates, card):
    source_table = f"{warehouse.database}.own"
    database = f"{warehouse.database}_out"
    make_sessions_df(spark, VALID_SESSIONS).write.partitionBy("run_id").saveAsTable(
        source_table
    )
    for _ in range(2):
        build_catalog_tables(spark, source_table, database, rates, card)
    assert_same_rows(
        spark.table(source_table).select(schemas.SESSIONS_SCHEMA.names),
        make_sessions_df(spark, VALID_SESSIONS),
    )

    unknown_model_df = make_sessions_df(spark, [session("s3", [span("a", "mystery")])])
    unknown_model_df.write.partitionBy("run_id").saveAsTable(
        source_table, mode="append"
    )
    with pytest.raises(Refused, match="mystery"):
        build_catalog_tables(spark, source_table, database, rates, card)
    assert spark.table(f"{database}.analyst_view").count() == 2
    assert collect_sorted_rows(
        spark.table(f"{database}.{names.COST_MART}"), "total_cost_usd"
    ) == [(0.0022,)]


def test_failed_mart_assertion_fails_refresh(warehouse, source, rates, card):
    negative_cost_path = source(
        "refund", [session("s1", [span("c1", tokens=(-1000, 0))])]
    )
    with pytest.raises(Refused, match="waste_not_negative"):
        refresh_warehouse(warehouse, negative_cost_path, rates, card)


@pytest.mark.parametrize(
    "name",
    ["ingest_sessions", "build_attempts", "refresh_warehouse", "run_file_stages"],
)
def test_query_logs_validation_failure_and_returns_no_rows(
    spark, tmp_path, caplog, name
):
    data_dir = write_data_dir(
        tmp_path, sessions=[session("s1", [span("c1")], harness="other")]
    )
    assert QUERIES[name](spark, data_dir).isEmpty()
    assert f"{name} was refused" in caplog.text


def test_unpriced_models_excluded_from_marts_are_logged(spark, warehouse, card, caplog):
    attempts_df = make_attempts_df(
        spark, [make_call("a"), make_call("b", model="new", task_id="t2")]
    )
    marts = store_marts(warehouse, attempts_df, card=card)
    assert collect_sorted_rows(marts[names.COST_MART], "model") == [("small",)]
    assert collect_sorted_rows(marts[names.RECONCILIATION_MART], "total_sessions") == [
        (2,)
    ]
    assert "unpriced_model: 'new'" in caplog.text


def test_analyst_view_reflects_latest_data_and_restricts_columns(
    spark, warehouse, card
):
    table = warehouse.table(names.ATTEMPTS)
    table.replace(price_for_marts(make_attempts_df(spark, [make_call("a")]), card))
    for _ in range(2):
        publish_analyst_view(table, "spend")
    table.replace(
        price_for_marts(
            make_attempts_df(spark, [make_call("b", status_code=2)] * 2), card
        )
    )
    assert spark.table("spend").columns == list(ANALYST_COLUMNS)
    assert (
        collect_sorted_rows(spark.table("spend"), "outcome_state") == [("FAILED",)] * 2
    )
    with pytest.raises(AnalysisException):
        spark.sql("SELECT input_tokens FROM spend")


def test_guarded_append_is_atomic_and_idempotent_per_file(
    spark, warehouse, source, rates
):
    ingest_sessions(warehouse, source("good", VALID_SESSIONS), rates.harnesses)
    valid_shard = [
        arrival(1, "", [span("a"), None], shard="clean"),
        arrival(2, "s1", shard="clean"),
    ]
    invalid_shard = [
        arrival(3, "s3", shard="spoilt"),
        arrival(4, None, harness=None, shard="spoilt"),
    ]
    table = warehouse.table(names.SESSIONS)
    for _ in range(2):
        file_results_df = guarded_append(
            table, make_arrivals_df(spark, valid_shard + invalid_shard)
        )
    assert collect_sorted_rows(file_results_df) == [
        ("clean", 2, 0, 0, 0, True),
        ("spoilt", 2, 1, 0, 1, False),
    ]
    appended_df = (
        table.read()
        .filter("arrival_id IS NOT NULL")
        .select(schemas.ARRIVALS_SCHEMA.names)
    )
    assert_same_rows(appended_df, make_arrivals_df(spark, valid_shard))


def test_quarantine_rerun_overwrites_both_tables(spark, warehouse, rates, card):
    arrivals_df = make_arrivals_df(
        spark, [arrival(1, "s1", [span("a"), span("b", start_time="soon")])]
    )
    for _ in range(2):
        quarantine_bad_calls(warehouse, arrivals_df, rates, card)
    accepted_df = warehouse.table(names.ACCEPTED_CALLS).read()
    rejected_df = warehouse.table(names.QUARANTINE).read()
    assert collect_sorted_rows(accepted_df, "call_id", "execution_cost_usd") == [
        ("a", 0.0012)
    ]
    reasons = collect_sorted_rows(rejected_df, "call_id", "start_time", "reject_reason")
    assert reasons == [("b", "soon", "bad_start")]
