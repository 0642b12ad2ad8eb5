"""Test approximations against exact results and evaluate models on holdout data."""

import random
import zlib
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import (
    timestamp_at,
    make_attempts_df,
    make_call,
    make_calls_df,
    fields_for_cost,
    session,
    make_sessions_df,
    span,
    text,
)
from tracecost.estimates import (
    clusters,
    forecast,
    intervals,
    joint_rates,
    outcomes,
    sketches,
)
from tracecost.operators.pricing import price
from tracecost.queries import estimating
from tracecost.queries.catalog import QUERIES
from tracecost.queries.support import with_shared_steps

ESTIMATE_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == estimating.__name__
]
PAIR_KEYS = ["model", "harness"]


@pytest.fixture(params=["sample traces", "awkward rows"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample traces" else awkward_dir


def run_reference_sql(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(with_shared_steps(query), data_dir).to_pandas()


def run_estimate(spark, name: str, data_dir: str) -> pd.DataFrame:
    return QUERIES[name](spark, data_dir).toArrow().to_pandas()


def is_holdout(key: str) -> bool:
    return zlib.crc32(key.encode()) % 5 == 0


@pytest.mark.parametrize("name", ESTIMATE_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "sampled_spend_estimate",
        "cost_per_success_intervals",
        "call_failure_model",
        "early_task_success_model",
        "task_usage_clusters",
    ],
)
def test_results_are_independent_of_input_row_order(
    spark, awkward_dir, reordered_dir, name
):
    assert_same_rows(
        QUERIES[name](spark, reordered_dir), QUERIES[name](spark, awkward_dir)
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    metric_groups = run_reference_sql(
        """UNPIVOT (
            SELECT model, harness, pico / 1e12 AS cost_usd,
                if(ended >= started, (epoch_us(ended) - epoch_us(started)) / 1e6, NULL)
                    AS latency_seconds
            FROM priced_attempts WHERE NOT is_synthetic_retry
        ) ON cost_usd, latency_seconds INTO NAME metric VALUE value""",
        data_dir,
    ).groupby([*PAIR_KEYS, "metric"])
    actual = run_estimate(spark, "approx_call_percentiles", data_dir)
    assert len(actual) == metric_groups.ngroups
    for row in actual.itertuples():
        sorted_values = np.sort(
            metric_groups.get_group((row.model, row.harness, row.metric))["value"]
        )
        assert row.value_count == len(sorted_values)
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            rank_bounds = np.array([quantile - 0.002, quantile + 0.002]) * len(
                sorted_values
            ) + [-1, 1]
            low, high = sorted_values[
                np.clip(rank_bounds.astype(int), 0, len(sorted_values) - 1)
            ]
            assert low <= value <= high


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = run_reference_sql(
        """WITH real AS (FROM attempts WHERE NOT is_synthetic_retry AND call_date IS NOT NULL)
        SELECT model, day AS call_date, count(*) FILTER (real.call_date = day) AS calls,
            count(DISTINCT task_id) FILTER (real.call_date = day) AS daily_tasks,
            count(DISTINCT task_id) AS weekly_tasks, count(DISTINCT run_id) AS weekly_runs
        FROM real JOIN (SELECT DISTINCT model, call_date AS day FROM real) USING (model)
        WHERE day - real.call_date BETWEEN 0 AND 6
        GROUP BY model, day""",
        data_dir,
    )
    actual = run_estimate(spark, "approx_active_tasks", data_dir)
    index_cols = ["model", "call_date"]
    actual, expected = (
        df.set_index(index_cols).sort_index() for df in (actual, expected)
    )
    assert actual["calls"].equals(expected["calls"])
    assert np.allclose(actual, expected, rtol=0.03)


def test_approx_distinct_counts_are_accurate_beyond_sketch_size(spark):
    attempts = make_attempts_df(spark, [make_call("c", run_id=None)]).selectExpr(
        "* EXCEPT (task_id)",
        "explode(CAST(sequence(1, 200000) AS ARRAY<STRING>)) AS task_id",
    )
    counts = collect_sorted_rows(
        sketches.approx_active_tasks(attempts), "weekly_tasks", "weekly_runs"
    )
    assert counts == [(pytest.approx(200_000, rel=0.03), 0)]


def test_sampled_spend_is_within_four_standard_errors(spark, data_dir):
    expected = run_reference_sql(
        """SELECT model, harness, sum(copies)::BIGINT AS row_count, count(*) AS ids,
            sum(cost) AS total, 3 * sqrt(sum(cost * cost)) AS error
        FROM (
            SELECT model, harness, count(*) AS copies, sum(pico) / 1e12 AS cost
            FROM priced_attempts GROUP BY model, harness, attempt_id
        ) GROUP BY ALL""",
        data_dir,
    )
    joined = run_estimate(spark, "sampled_spend_estimate", data_dir).merge(
        expected, "outer", PAIR_KEYS
    )
    assert (joined.attempts == joined.row_count).all()
    assert (
        abs(joined.sampled_attempts - joined.ids / 10) <= 2 + 1.2 * np.sqrt(joined.ids)
    ).all()
    assert (abs(joined.estimated_cost_usd - joined.total) <= 4 * joined.error).all()


@pytest.mark.parametrize("seed", [42, 7])
def test_confidence_intervals_match_brute_force_bootstrap(spark, card, seed):
    rng = random.Random(3)
    costs = np.array([round(rng.lognormvariate(0, 0.8), 6) for _ in range(3_000)])
    succeeded = np.array([rng.random() < 0.7 for _ in costs])
    rows = [
        make_call(
            f"c{n}",
            task_id=f"t{n // 2}",
            status_code=1 if ok else None,
            **fields_for_cost(usd),
        )
        for n, (usd, ok) in enumerate(zip(costs, succeeded))
    ]
    rows += [make_call(f"few{n}", task_id=f"t{n}", harness="few") for n in range(29)]
    rows += [
        make_call(f"bad{n}", task_id=f"t{n}", harness="bad", status_code=2)
        for n in range(40)
    ]
    attempts = price(make_attempts_df(spark, rows), card)
    all_failed, small_sample, large_sample = collect_sorted_rows(
        intervals.cost_per_success_intervals(attempts, seed=seed)
    )
    assert all_failed[2:] == (40, None, None, None)
    assert small_sample[2:] == (29, pytest.approx(0.0012), None, None)

    sample_indices = np.random.default_rng(1).integers(1_500, size=(5_000, 1_500))
    task_totals = (values.reshape(-1, 2).sum(axis=1) for values in (costs, succeeded))
    total_costs, success_counts = (
        values[sample_indices].sum(axis=1) for values in task_totals
    )
    *_, task_count, ratio, ci_low, ci_high = large_sample
    assert (task_count, ratio) == (1_500, pytest.approx(costs.sum() / succeeded.sum()))
    assert 0.005 < np.mean(total_costs / success_counts < ci_low) < 0.06
    assert 0.005 < np.mean(total_costs / success_counts > ci_high) < 0.06


def test_confidence_intervals_match_bootstrap_for_each_pair_with_outlier_tasks(
    spark, data_dir
):
    task_groups = run_reference_sql(
        """SELECT model, harness, sum(pico) / 1e12 AS spent, count(*) FILTER (succeeded) AS won
        FROM priced_attempts GROUP BY model, harness, task_id ORDER BY task_id""",
        data_dir,
    ).groupby(PAIR_KEYS)
    actual = run_estimate(spark, "cost_per_success_intervals", data_dir)
    assert len(actual) == task_groups.ngroups
    for row in actual.itertuples():
        tasks = task_groups.get_group((row.model, row.harness))
        assert row.tasks == len(tasks)
        if len(tasks) < 30:
            assert np.isnan([row.ci_low, row.ci_high]).all()
            continue
        sample_indices = np.random.default_rng(1).integers(
            len(tasks), size=(10_000, len(tasks))
        )
        ratios = tasks.spent.to_numpy()[sample_indices].sum(
            axis=1
        ) / tasks.won.to_numpy()[sample_indices].sum(axis=1)
        assert 0.01 < np.mean(ratios < row.ci_low) < 0.05
        assert 0.01 < np.mean(ratios > row.ci_high) < 0.05


def test_joint_rates_are_multiplicative_and_match_both_marginals(spark, data_dir):
    fit = run_estimate(spark, "joint_failure_rate_fit", data_dir)
    fit["excess"] = (fit.calls + 1) * fit.fitted_rate - (fit.failed_calls + 0.5)
    for key in PAIR_KEYS:
        assert np.allclose(fit.groupby(key).excess.sum(), 0, atol=1e-8)
    design_matrix = pd.get_dummies(fit[PAIR_KEYS]).to_numpy(float)
    log_rates = np.log(fit.fitted_rate)
    assert np.allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[0],
        log_rates,
        atol=1e-10,
    )


def test_joint_rates_converge_for_sparsely_connected_groups(spark):
    # Synthetic data: each harness has its own model, and a single call links it to the next one.
    calls = spark.range(60_000).selectExpr(
        "STRING(id % 6) AS harness",
        "STRING(id % 6 + INT(id < 5)) AS model",
        "IF(id DIV 6 % (2 + id % 6 * 9) = 0, 2, 1) AS status_code",
    )
    fit = joint_rates.joint_failure_rate_fit(calls).toPandas()
    fit["excess"] = (fit.calls + 1) * fit.fitted_rate - (fit.failed_calls + 0.5)
    # The (model, harness) pairs form a chain, so matching the marginals forces every residual to zero.
    assert np.allclose(fit.excess, 0, atol=1e-7)


def test_failure_model_learns_high_cardinality_categorical_feature(spark):
    rows = [
        make_call(
            f"c{n}", task_id=f"t{n}", benchmark=f"b{n % 2_000}", status_code=1 + n % 2
        )
        for n in range(20_000)
    ]
    predictions = outcomes.call_failure_model(make_calls_df(spark, rows)).toPandas()
    assert relative_log_loss(predictions, "failed", "failure_probability")[True] < 0.5


def test_model_scoring_works_after_spark_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    calls = make_calls_df(
        spark,
        [make_call(f"c{n}", task_id=f"t{n}", status_code=n % 2) for n in range(20)],
    )
    assert len(outcomes.call_failure_model(calls).collect()) == 20


def test_closely_spaced_points_produce_five_clusters(spark):
    tokens = [*(10_000.0 + n for n in range(200)), *[None] * 20]
    rows = [
        make_call(f"c{n}", task_id=f"t{n}", input_tokens=count)
        for n, count in enumerate(tokens)
    ]
    cluster_ids = (
        clusters.task_usage_clusters(make_calls_df(spark, rows))
        .select("cluster")
        .distinct()
    )
    assert collect_sorted_rows(cluster_ids) == [(n,) for n in range(5)]


def relative_log_loss(
    df: pd.DataFrame, label_col: str, probability_col: str
) -> pd.Series:
    """Return mean log loss relative to predicting the training base rate, grouped by ``is_holdout``."""
    assert df[probability_col].between(0, 1, inclusive="neither").all()
    df = df.dropna(subset=label_col).astype({label_col: bool})

    def mean_log_loss(predicted):
        losses = -np.log(np.where(df[label_col], predicted, 1 - predicted))
        return pd.Series(losses).groupby(df.is_holdout.to_numpy()).mean()

    return mean_log_loss(df[probability_col]) / mean_log_loss(
        df[~df.is_holdout][label_col].mean()
    )


def test_failure_model_outperforms_base_rate(spark, data_dir):
    calls = run_reference_sql(
        "SELECT call_id, task_id, ok FROM distinct_calls", data_dir
    )
    predictions = run_estimate(spark, "call_failure_model", data_dir).merge(
        calls, "outer", validate="1:1"
    )
    assert (predictions.failed != predictions.ok).all()
    assert (predictions.is_holdout == predictions.task_id.map(is_holdout)).all()
    loss = relative_log_loss(predictions, "failed", "failure_probability")
    assert loss[False] <= 1
    assert loss[True] <= 0.92 or predictions.is_holdout.sum() < 2_000


def test_failure_model_uses_only_statuses_of_earlier_calls(spark, awkward_rows):
    holdout_task_id = next(
        task_id for task_id in map("held-{}".format, range(99)) if is_holdout(task_id)
    )
    start_times = {
        "first": text(),
        "tie a": text(5),
        "tie b": text(5),
        "next": text(9),
        "undated": None,
    }

    def predict_probabilities(status):
        rows = [
            make_call(
                call_id,
                task_id=holdout_task_id,
                start_time=start,
                status_code=1 if call_id == "first" else status,
            )
            for call_id, start in start_times.items()
        ]
        predictions = outcomes.call_failure_model(
            make_calls_df(spark, awkward_rows["calls"] + rows)
        )
        return dict(collect_sorted_rows(predictions, "call_id", "failure_probability"))

    with_successes = predict_probabilities(1)
    with_failures = predict_probabilities(2)
    assert [
        call_id
        for call_id in with_successes
        if with_successes[call_id] != with_failures[call_id]
    ] == ["next"]


def test_early_success_model_outperforms_base_rate(spark, data_dir):
    predictions = run_estimate(spark, "early_task_success_model", data_dir)
    sessions = run_reference_sql("SELECT session_id FROM sessions", data_dir)
    assert sorted(predictions.session_id) == sorted(sessions.session_id)
    assert (predictions.is_holdout == predictions.session_id.map(is_holdout)).all()
    loss = relative_log_loss(predictions, "success", "solve_probability")
    assert loss[False] <= 1
    assert loss[True] <= 0.93 or predictions.is_holdout.sum() < 500


def test_early_success_model_ignores_later_calls_and_session_outcomes(
    spark, awkward_rows
):
    early_spans = [None, span("a"), span("b", status=2), None, span("c")]
    short_session = session("short", early_spans, success=None)
    later_spans = [span("d", "large", status=2)] * 9
    long_session = session(
        "long", early_spans + later_spans, success=None, score=1.0, steps=12
    )
    sessions = make_sessions_df(
        spark, [*awkward_rows["sessions"], short_session, long_session]
    )
    predictions = outcomes.early_task_success_model(sessions)
    probabilities = dict(
        collect_sorted_rows(predictions, "session_id", "solve_probability")
    )
    assert probabilities["short"] == probabilities["long"]


def test_token_imputation_outperforms_global_ratio_baseline(spark, data_dir):
    calls = run_reference_sql(
        """SELECT call_id, input_message_length AS length, input_token_price_per_million AS price
        FROM distinct_calls LEFT JOIN model_prices USING (model)""",
        data_dir,
    )
    imputed = run_estimate(spark, "impute_missing_usage", data_dir).merge(
        calls, "outer", validate="1:1"
    )
    assert (imputed.predicted_input_tokens >= 0).all()
    expected_cost = np.where(
        imputed.input_tokens.isna(),
        imputed.predicted_input_tokens * imputed.price / 1e6,
        0,
    )
    assert np.allclose(imputed.hidden_cost_usd, expected_cost, equal_nan=True)

    labeled = imputed.dropna(subset="input_tokens")
    train = labeled[~labeled.is_holdout]
    holdout = labeled[labeled.is_holdout]
    baseline = holdout.length * train.input_tokens.sum() / train.length.sum()
    predictions = (holdout.predicted_input_tokens, baseline)
    mean_abs_errors = [
        abs(predicted - holdout.input_tokens).mean() for predicted in predictions
    ]
    assert mean_abs_errors[0] <= 0.6 * mean_abs_errors[1] or len(holdout) < 500


def test_clusters_are_compact_and_tasks_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    expected = run_reference_sql(
        """SELECT task_id, count(*) AS calls, avg(greatest(billed_in, 0)) AS mean_input_tokens,
            avg(greatest(billed_out, 0)) AS mean_output_tokens, avg((NOT ok)::INT) AS failed_share,
            avg(has_tool_definitions::INT) AS tool_share
        FROM distinct_calls GROUP BY task_id""",
        data_dir,
    )
    actual = run_estimate(spark, "task_usage_clusters", data_dir)
    actual, expected = (
        df.set_index("task_id").sort_index() for df in (actual, expected)
    )
    labels = actual.pop("cluster").to_numpy()
    pd.testing.assert_frame_equal(actual, expected)

    features = np.hstack([np.log1p(actual.iloc[:, :3]), actual.iloc[:, 3:]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, kinds):
    rows = [
        make_call(f"c{n}", task_id=f"t{n}", status_code=1 + n % kinds)
        for n in range(12)
    ]
    clustered = clusters.task_usage_clusters(make_calls_df(spark, rows))
    assert set(collect_sorted_rows(clustered, "failed_share", "cluster")) == {
        (n, n) for n in range(kinds)
    }


def test_forecast_outperforms_mean_baseline_with_calibrated_intervals_on_holdout_week(
    spark,
):
    rng = random.Random(5)
    weekly_pattern = [10, 10, 10, 10, 10, 3, 3]
    spend = {
        (f"m{model}", day): weekly_pattern[day % 7] * rng.uniform(0.6, 1.4)
        for model in range(40)
        for day in range(35)
    }
    rows = [
        make_call("c", model=model, start_time=text(days=day), input_tokens=usd)
        for (model, day), usd in spend.items()
    ]
    attempts = make_attempts_df(spark, rows).withColumnRenamed(
        "input_tokens", "execution_cost_usd"
    )
    forecasts = (
        forecast.daily_spend_forecast(attempts, as_of=timestamp_at(days=27).date())
        .toArrow()
        .to_pandas()
    )

    actual = np.array(
        [spend[row.model, 27 + row.days_ahead] for row in forecasts.itertuples()]
    )
    assert len(forecasts) == 40 * 7
    assert (
        abs(forecasts.forecast_cost_usd - actual).mean()
        < 0.65 * abs(np.mean(weekly_pattern) - actual).mean()
    )
    assert (
        0.7
        < np.mean(
            (forecasts.low_cost_usd <= actual) & (actual <= forecasts.high_cost_usd)
        )
        < 0.92
    )


def test_forecast_handles_steady_new_retired_and_free_models(spark, card):
    active_days = {
        "small": range(40),
        "large": [39],
        "safe": range(5),
        "free": range(40),
    }
    rows = [
        make_call("c", model=m, start_time=text(days=d))
        for m, days in active_days.items()
        for d in days
    ]
    attempts = price(
        make_attempts_df(spark, [*rows, make_call("undated", start_time=None)]), card
    )
    next_day = forecast.daily_spend_forecast(attempts).where("days_ahead = 1")
    assert set(collect_sorted_rows(next_day, "forecast_date")) == {(date(2026, 4, 29),)}
    actual = collect_sorted_rows(
        next_day, "model", "low_cost_usd", "forecast_cost_usd", "high_cost_usd"
    )
    assert {model: bounds for model, *bounds in actual} == {
        "free": [0, 0, 0],
        "large": pytest.approx([0, 0.0075, 0.015]),
        "safe": [0, 0, 0],
        "small": pytest.approx([0.0012] * 3),
    }
