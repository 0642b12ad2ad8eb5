"""Reports on synthetic retry drift and sensitivity to the calibration settings.

Probabilities depend only on harness and model, so most reports aggregate by that pair first and
join the failure rates to the much smaller result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tracecost.functions.money import (
    cast_decimals_to_double,
    or_zero,
    ratio,
    token_cost,
    usd_sum,
)
from tracecost.functions.outcomes import CALL_FAILED, REAL, SYNTHETIC
from tracecost.operators.pricing import join_prices
from tracecost.operators.retries import (
    ERROR_TYPES,
    FILE_POLICY,
    TABLE_POLICY,
    clip_sql,
    join_failure_rates,
    raw_relative_risk_sql,
    with_probability,
)
from tracecost.operators.subtotals import with_subtotals
from tracecost.settings import FailureRates

_HAS_INJECTION_PROBABILITY = "injection_probability IS NOT NULL"


def _count_real_and_synthetic(attempts: DataFrame, *keys: str) -> DataFrame:
    return attempts.groupBy(*keys).agg(
        expr(f"count_if({REAL}) AS real_rows"),
        expr(f"count_if({SYNTHETIC}) AS synthetic_rows"),
    )


def injection_summary(attempts: DataFrame, rates: FailureRates) -> DataFrame:
    """Return retries per real call by shard, plus a grand total row with a null shard."""
    counts = with_subtotals(_count_real_and_synthetic(attempts, "shard"), ["shard"])
    injection_rate = expr(
        "coalesce(try_divide(synthetic_rows, real_rows), 0) AS injection_rate"
    )
    mean_rate = lit(rates.mean_model_rate).cast("double").alias("mean_model_rate")
    return counts.drop("depth").select("*", injection_rate, mean_rate)


def _compute_drift(attempts: DataFrame, rates: FailureRates, *keys: str) -> DataFrame:
    pair_counts = with_probability(
        _count_real_and_synthetic(attempts, "harness", "model"), rates
    ).filter(_HAS_INJECTION_PROBABILITY)
    expected_retries = "sum(real_rows * injection_probability)"
    threshold = rates.calibration.drift_warning_threshold
    return (
        pair_counts.groupBy(*map(expr, keys))
        .agg(
            expr("sum(real_rows) AS real_rows"),
            expr("sum(synthetic_rows) AS synthetic_rows"),
            ratio("sum(synthetic_rows)", "sum(real_rows)").alias("actual_rate"),
            ratio(expected_retries, "sum(real_rows)").alias("expected_rate"),
        )
        .filter("real_rows > 0")
        .selectExpr("*", "actual_rate - expected_rate AS drift")
        .selectExpr("*", f"abs(drift) > {threshold}D AS is_drifting")
    )


def drift_by_harness(attempts: DataFrame, rates: FailureRates) -> DataFrame:
    """Compare each harness's actual retry rate with the rate expected for its model mix."""
    return _compute_drift(attempts, rates, "harness", "harness_rate")


def drift_by_model(attempts: DataFrame, rates: FailureRates) -> DataFrame:
    """Compare actual and expected retry rates per model and flag clipped relative risks."""
    raw_risk = raw_relative_risk_sql(rates)
    was_clipped = f"relative_risk <> {raw_risk} AS was_clipped"
    risk_exprs = (f"{raw_risk} AS raw_relative_risk", "relative_risk", was_clipped)
    return _compute_drift(attempts, rates, "model", "model_rate", *risk_exprs)


def drift_by_shard(attempts: DataFrame, rates: FailureRates) -> DataFrame:
    """Return the retry rate drift and its z-score for each shard.

    Small shards drift due to sampling noise. An absolute ``z_score`` above about 3 is significant.
    """
    pair_counts = _count_real_and_synthetic(attempts, "shard", "harness", "model")
    expected = "sum(real_rows * injection_probability)"
    variance = "sum(real_rows * injection_probability * (1 - injection_probability))"
    return (
        with_probability(pair_counts, rates)
        .filter(_HAS_INJECTION_PROBABILITY)
        .groupBy("shard")
        .agg(
            expr("sum(real_rows) AS real_rows"),
            expr("sum(synthetic_rows) AS synthetic_rows"),
            expr(f"{expected} AS expected_retries"),
            ratio(f"sum(synthetic_rows) - {expected}", "sum(real_rows)").alias("drift"),
            ratio(f"sum(synthetic_rows) - {expected}", f"sqrt({variance})").alias(
                "z_score"
            ),
        )
        .filter("real_rows > 0")
    )


def error_type_spread(attempts: DataFrame) -> DataFrame:
    """Count each harness's retries by error type and test the distribution for uniformity.

    A ``chi_square`` above 13.8 rejects uniformity at p < 0.001. This detects the bias in CRC-32
    sampling, which assigns a single error type to a harness with few retries.
    """
    counts = [
        expr(f"count_if(error_type = '{name}') AS {name}") for name in ERROR_TYPES
    ]
    total = " + ".join(ERROR_TYPES)
    expected_count = f"(({total}) / {len(ERROR_TYPES)})"
    sum_of_squares = " + ".join(
        f"pow({name} - {expected_count}, 2)" for name in ERROR_TYPES
    )
    return (
        attempts.filter(SYNTHETIC)
        .groupBy("harness")
        .agg(expr("count(*) AS retries"), *counts)
        .withColumn("chi_square", ratio(sum_of_squares, expected_count))
    )


def retry_hash_comparison(
    calls: DataFrame, rates: FailureRates, card: DataFrame
) -> DataFrame:
    """Compare the retry samples of the file stages (CRC-32) and the table build (xxHash).

    The two hashes select different calls but should produce nearly the same total cost.
    """
    derived_cols = {
        "crc_draw": FILE_POLICY.draws.uniform("call_id"),
        "xxh_draw": TABLE_POLICY.draws.uniform("call_id"),
        "call_cost": token_cost(),
        "retry_cost": token_cost(output_tokens="0"),
    }
    in_crc = "crc_draw < injection_probability"
    in_xxh = "xxh_draw < injection_probability"
    comparison = (
        with_probability(join_prices(calls, card), rates)
        .filter(_HAS_INJECTION_PROBABILITY)
        .withColumns(derived_cols)
        .groupBy("model")
        .agg(
            expr("count(*) AS calls"),
            expr(f"count_if({in_crc}) AS crc_retries"),
            expr(f"count_if({in_xxh}) AS xxh_retries"),
            expr(f"count_if({in_crc} AND {in_xxh}) AS shared_retries"),
            usd_sum(f"call_cost + IF({in_crc}, retry_cost, 0)").alias(
                "crc_total_cost_usd"
            ),
            usd_sum(f"call_cost + IF({in_xxh}, retry_cost, 0)").alias(
                "xxh_total_cost_usd"
            ),
        )
    )
    return cast_decimals_to_double(comparison)


def retry_formula_sensitivity(
    calls: DataFrame, rates: FailureRates, card: DataFrame
) -> DataFrame:
    """Compare expected retry spend under the calibration formula and two simpler alternatives.

    Returns one row per harness, model and formula.
    """
    cap = rates.calibration.injection_probability_cap
    formulas = f"""stack(3,
        'averaged', (harness_rate + model_rate) / 2,
        'unclipped', {clip_sql(f'harness_rate * {raw_relative_risk_sql(rates)}', 0, cap)},
        'clipped', injection_probability
    ) AS (formula, probability)"""
    pair_usage = calls.groupBy("harness", "model").agg(
        expr("count(*) AS calls"),
        expr(f"sum({or_zero('input_tokens')}) AS input_tokens"),
    )
    return (
        with_probability(join_prices(pair_usage, card), rates)
        .filter(_HAS_INJECTION_PROBABILITY)
        .withColumn("input_cost", token_cost(output_tokens="0"))
        .selectExpr("*", formulas)
        .selectExpr(
            "harness",
            "model",
            "formula",
            "calls",
            "probability",
            "calls * probability AS expected_retries",
            "input_cost * probability AS expected_retry_cost_usd",
        )
    )


def failures_by_pair(calls: DataFrame) -> DataFrame:
    """Count ``calls`` and ``failed_calls`` by harness and model, excluding null keys."""
    return (
        calls.filter("harness IS NOT NULL AND model IS NOT NULL")
        .groupBy("harness", "model")
        .agg(
            expr("count(*) AS calls"), expr(f"count_if({CALL_FAILED}) AS failed_calls")
        )
    )


def observed_failure_rates(calls: DataFrame, rates: FailureRates) -> DataFrame:
    """Return observed failure rates by harness, by model and by both, with any configured rate."""
    grains = """stack(3,
        'harness', harness, NULL,
        'model', NULL, model,
        'pair', harness, model
    ) AS (grain, harness, model)"""
    observed = (
        failures_by_pair(calls)
        .selectExpr(grains, "calls", "failed_calls")
        .groupBy("grain", "harness", "model")
        .agg(expr("sum(calls) AS calls"), expr("sum(failed_calls) AS failed_calls"))
    )
    return join_failure_rates(observed, rates).selectExpr(
        *observed.columns,
        "failed_calls / calls AS observed_rate",
        "IF(grain = 'pair', NULL, coalesce(harness_rate, model_rate)) AS configured_rate",
    )
