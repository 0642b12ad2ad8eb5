"""Tests for synthetic retry injection and calibration."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    HARNESS_RATES,
    MODEL_RATES,
    NAN,
    timestamp_at,
    make_call,
    make_calls_df,
    text,
)
from tracecost.errors import Refused
from tracecost.functions.draws import Crc32Draws, XxHashDraws
from tracecost.operators.pricing import price
from tracecost.operators.retries import (
    FILE_POLICY,
    TABLE_POLICY,
    RetryPolicy,
    inject_retries,
    priced_attempts,
    synthetic_retries,
    with_probability,
)
from tracecost.quality.retries import TIMING_RULES, require_retry_timing
from tracecost.quality.rules import require_rules
from tracecost.reports import calibration
from tracecost.settings import Calibration
from tracecost.sources.settings_files import (
    failure_rates,
    load_failure_rates,
    load_rate_card,
)

EXAMPLES = Path(__file__).parents[1] / "examples"
parametrize_policies = pytest.mark.parametrize(
    "policy", [TABLE_POLICY, FILE_POLICY], ids=["table", "file"]
)


@pytest.fixture(scope="module")
def calls(spark):
    rows = [
        make_call(
            f"c{n}", model="large", start_time=text(60 * n), end_time=text(60 * n + 30)
        )
        for n in range(150)
    ]
    return make_calls_df(spark, rows)


@pytest.mark.parametrize(
    ("harness", "model", "risk", "probability"),
    [
        ("often", "average", 1.0, 0.2928),
        ("often", "worst", 2.0, 0.5856),
        ("often", "flawless", 0.5, 0.1464),
        ("mostly", "worst", 2.0, 0.95),
        ("unknown", "worst", 2.0, None),
        ("often", "unknown", None, None),
    ],
)
def test_injection_probability(spark, harness, model, risk, probability):
    model_rates = {"average": 0.0762, "worst": 100, "flawless": 0}
    rates = failure_rates(
        spark, {"often": 0.2928, "mostly": 0.6}, model_rates, fixed_mean=0.0762
    )
    result_df = with_probability(
        make_calls_df(spark, [make_call("c1", harness=harness, model=model)]), rates
    )
    assert collect_sorted_rows(result_df, "relative_risk", "injection_probability") == [
        (risk, probability)
    ]


def test_mean_model_rate_includes_all_configured_models_and_must_be_positive(spark):
    assert (
        failure_rates(spark, {}, {"a": 0.1, "b": 0.2, "unused": 0.0}).mean_model_rate
        == 0.1
    )
    with pytest.raises(Refused, match="must be positive"):
        with_probability(make_calls_df(spark, []), failure_rates(spark, {}, {"a": 0.0}))


def test_table_policy_retry_bills_input_only_and_leaves_original_call_unchanged(
    spark, rates, card
):
    call_df = make_calls_df(
        spark, [make_call("c1", model="large", start_time="2026-03-20T00:00:10+00:00")]
    )
    attempts_df = priced_attempts(call_df, rates, card)
    assert collect_sorted_rows(attempts_df, "attempt_id", "start_time", "end_time") == [
        ("c1_attempt_0", timestamp_at(-0.481), timestamp_at(1.124)),
        ("c1_attempt_1", timestamp_at(10), timestamp_at(30)),
    ]
    columns = (
        "status_code",
        "status_message",
        "output_tokens",
        "output_message_length",
    )
    assert collect_sorted_rows(
        attempts_df, *columns, "outcome_state", "execution_cost_usd"
    ) == [
        (1, "", 100, 50, "SUCCESS", 0.0075),
        (2, "synthetic_failure", 0, 0, "FAILED", 0.005),
    ]


def test_file_policy_retry_delays_original_call(spark, rates):
    call_df = make_calls_df(
        spark, [make_call("c1", start_time=text(10), input_tokens=NAN, status_code=2)]
    )
    columns = ("start_time", "end_time", "error_type", "status_message", "input_tokens")
    assert collect_sorted_rows(
        inject_retries(call_df, rates, FILE_POLICY), *columns
    ) == [
        (timestamp_at(4.275995), timestamp_at(5.419933), "rate_limit", "", None),
        (timestamp_at(11.143937), timestamp_at(31.143937), None, "", None),
    ]


@parametrize_policies
def test_injection_preserves_calls_and_adds_only_synthetic_retries(
    calls, rates, policy
):
    attempts_df = inject_retries(calls, rates, policy)
    unchanged_cols = [
        name for name in calls.columns if name not in ("start_time", "end_time")
    ]
    assert_same_rows(
        attempts_df.filter("NOT is_synthetic_retry").select(unchanged_cols),
        calls.select(unchanged_cols),
    )
    assert_same_rows(
        attempts_df.filter("is_synthetic_retry"),
        synthetic_retries(calls, rates, policy),
    )
    assert require_rules(attempts_df, TIMING_RULES, "attempts") > 200
    require_retry_timing(attempts_df)


@parametrize_policies
def test_injection_is_independent_of_row_order_and_partitioning(calls, rates, policy):
    shuffled_df = calls.repartition(5).sortWithinPartitions(
        "start_time", ascending=False
    )
    assert_same_rows(
        inject_retries(shuffled_df, rates, policy), inject_retries(calls, rates, policy)
    )


@pytest.mark.parametrize("draws", [XxHashDraws, Crc32Draws])
def test_different_seeds_select_different_calls(calls, rates, draws):
    first_df, second_df = (
        synthetic_retries(calls, rates, RetryPolicy(draws(seed))) for seed in (42, 43)
    )
    assert collect_sorted_rows(first_df, "call_id") != collect_sorted_rows(
        second_df, "call_id"
    )


@parametrize_policies
def test_retry_timing_matches_calibration(spark, calls, policy):
    slow_calibration = Calibration(
        retry_duration_seconds=(20, 21), retry_buffer_seconds=(40, 40)
    )
    rates = failure_rates(spark, HARNESS_RATES, MODEL_RATES, slow_calibration)
    retries_df = synthetic_retries(calls, rates, policy)
    for start, end, call_start in collect_sorted_rows(
        retries_df, "start_time", "end_time", "original_start_time"
    ):
        assert timedelta(seconds=20) <= end - start <= timedelta(seconds=21)
        assert call_start - end == timedelta(seconds=40)


def test_injection_raises_on_missing_failure_rate(spark, rates):
    with pytest.raises(
        PySparkException, match="no failure rate for harness shaky or model other"
    ):
        inject_retries(
            make_calls_df(spark, [make_call("c1", model="other")]), rates
        ).collect()


@parametrize_policies
def test_observed_rates_match_targets_but_only_xxhash_gives_uniform_error_types(
    spark, rates, policy
):
    calls_df = make_calls_df(spark, [make_call("c", harness="steady")]).selectExpr(
        "* EXCEPT (call_id)",
        "explode(transform(sequence(1, 60000), n -> left(md5(STRING(n)), 16))) AS call_id",
    )
    attempts_df = inject_retries(calls_df, rates, policy)
    assert abs(calibration.drift_by_shard(attempts_df, rates).first().z_score) < 3
    assert abs(calibration.drift_by_harness(attempts_df, rates).first().drift) < 0.003
    is_uniform = calibration.error_type_spread(attempts_df).first().chi_square < 13.8
    assert is_uniform == (policy == TABLE_POLICY)


def test_loads_example_settings(spark):
    rates = load_failure_rates(spark, str(EXAMPLES / "failure_rates.yaml"))
    card = load_rate_card(spark, str(EXAMPLES / "rate_card.yaml"))
    call_df = make_calls_df(
        spark, [make_call("c1", harness="coding_agent", model="example-large")]
    )
    priced_df = price(with_probability(call_df, rates), card)
    assert rates.calibration == Calibration()
    assert collect_sorted_rows(
        priced_df, "injection_probability", "execution_cost_usd"
    ) == [(0.375, 0.006)]


def test_rejects_invalid_settings(spark, tmp_path):
    invalid_path = tmp_path / "rates.yaml"
    invalid_path.write_text(
        (EXAMPLES / "failure_rates.yaml").read_text().replace("_cap", "_max")
    )
    with pytest.raises(Refused, match="injection_probability_max"):
        load_failure_rates(spark, str(invalid_path))
    with pytest.raises(Refused, match="no section model_pricing"):
        load_rate_card(spark, str(EXAMPLES / "failure_rates.yaml"))
    with pytest.raises(Refused, match="relative_risk_bounds"):
        Calibration(relative_risk_bounds=(2, 1))
