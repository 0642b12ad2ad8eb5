"""Test that data quality checks accept valid data and report violations in invalid data."""

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import (
    make_attempts_df,
    make_call,
    make_calls_df,
    make_retry,
    session,
    make_sessions_df,
    span,
    text,
)
from tracecost import names
from tracecost.errors import Refused
from tracecost.operators.marts import cost_per_success
from tracecost.operators.pricing import price
from tracecost.operators.spans import flatten_spans
from tracecost.plans.marts import MARTS
from tracecost.quality.costs import require_same_total, require_valid_costs
from tracecost.quality.coverage import MAX_NAMED_KEYS, require_coverage
from tracecost.quality.marts import check_marts, require_passed
from tracecost.quality.retries import require_retry_timing
from tracecost.quality.rules import count_violations, sql_text
from tracecost.quality.sessions import (
    require_schema_and_grain,
    require_matching_span_counts,
)
from tracecost.quality.settings import require_valid_rate_card, require_valid_rates
from tracecost.sources.schemas import INPUT_PRICE_COL
from tracecost.sources.settings_files import failure_rates, rate_card


def test_coverage_error_lists_all_unmatched_keys_in_order(spark, rates, card):
    models = ("half-priced", "new", "unrated", None, "small")
    rows = [make_call("c", model=model) for model in models]
    calls = make_calls_df(spark, [*rows, make_call("c", harness="Shaky")])
    with pytest.raises(Refused) as exc_info:
        require_coverage(calls, rates, card)
    assert str(exc_info.value).endswith(
        "unknown_harness: 'Shaky'; null_model: None; unrated_model: 'unrated'; "
        "unpriced_model: 'new'; incompletely_priced_model: 'half-priced'"
    )


def test_coverage_ignores_unused_entries_and_omitted_settings(spark, rates, card):
    require_coverage(make_calls_df(spark, [make_call("c")]), rates, card)
    require_coverage(make_calls_df(spark, [make_call("c", model="new")]), rates)
    require_coverage(
        make_calls_df(spark, [make_call("c", model="unrated", harness=None)]), card=card
    )


def test_coverage_error_truncates_keys_and_writes_full_list_to_parquet(
    spark, rates, card
):
    calls = spark.range(150).selectExpr("concat('h-', id) AS harness", "'new' AS model")
    with pytest.raises(
        Refused, match="and 50 more; unpriced_model: 'new'; all are"
    ) as exc_info:
        require_coverage(calls, rates, card)
    summary, _, report_path = str(exc_info.value).rpartition("all are listed in ")
    assert summary.count("'h-") == MAX_NAMED_KEYS
    counts = spark.read.parquet(report_path).groupBy("problem").count()
    assert collect_sorted_rows(counts) == [
        ("unknown_harness", 150),
        ("unpriced_model", 1),
    ]


def test_rejects_settings_with_duplicate_keys_or_out_of_range_values(
    spark, rates, card
):
    require_valid_rates(rates)
    require_valid_rate_card(card)
    with pytest.raises(Refused, match="model rates: 1 rows break rate_is_a_share"):
        require_valid_rates(failure_rates(spark, {"shaky": 1}, {"small": 29.3}))
    negative_price_card = rate_card(spark, {"small": {INPUT_PRICE_COL: -1}})
    with pytest.raises(
        Refused, match="2 rows break model_listed_once, 1 rows break price_is_not"
    ):
        require_valid_rate_card(card.union(negative_price_card))


def test_retry_timing_counts_each_violation_once_per_retry(spark):
    valid_rows = [
        make_call("a", start_time=text(10)),
        make_retry("a", end_time=text(5)),
    ]
    require_retry_timing(make_attempts_df(spark, valid_rows))
    invalid_rows = [
        *[make_call("late", start_time=text(10)), make_retry("late", end_time=text(15))]
        * 3,
        make_call("touching", start_time="2026-03-20T02:00:10+02:00"),
        make_retry("touching", end_time=text(10)),
        make_retry("untimed", end_time="NaT"),
        make_retry("alone"),
    ]
    with pytest.raises(Refused, match="2 inversion, 1 no_real_call, 1 null_time"):
        require_retry_timing(make_attempts_df(spark, valid_rows + invalid_rows))


def test_cost_validation_allows_zero_and_rejects_negative_or_null(spark, card):
    def price_calls(*rows):
        return price(make_calls_df(spark, rows), card, keep_unpriced=True)

    require_valid_costs(
        price_calls(make_call("cancels", model="safe", input_tokens=-300.0))
    )
    with pytest.raises(
        Refused, match="1 rows break cost_is_known, 1 rows break cost_is_not_neg"
    ):
        require_valid_costs(
            price_calls(
                make_call("a", model="new"),
                make_call("b", input_tokens=-1e4),
                make_call("c"),
            )
        )


def test_report_total_must_reconcile_with_attempts(spark, card):
    attempts = price(
        make_attempts_df(
            spark, [make_call("a"), make_retry("a"), make_call("b", model="large")]
        ),
        card,
    )
    mart = cost_per_success(attempts)
    require_same_total(attempts, mart, "total_cost_usd")
    with pytest.raises(Refused, match="by -0.0075"):
        require_same_total(attempts, mart.filter("model = 'small'"), "total_cost_usd")


def test_schema_and_grain_check_reports_all_violations(spark):
    def make_sessions(*session_ids):
        return make_sessions_df(spark, map(session, session_ids))

    require_schema_and_grain(make_sessions("a", "A").drop("shard"), expected_rows=2)
    expected_error = "missing_columns: score; extra_columns: shard; null_keys: 1; repeated_keys: 1; found 3"
    with pytest.raises(Refused, match=expected_error):
        require_schema_and_grain(
            make_sessions("a", "a", None).drop("score"), expected_rows=2
        )


def test_span_count_reconciliation_detects_missing_and_extra_calls(spark):
    rows = [session("s", [span("a"), None, span("b")]), session("t", None)]
    sessions = make_sessions_df(spark, rows)
    calls = flatten_spans(sessions)
    require_matching_span_counts(sessions, calls)
    unmatched_calls = calls.selectExpr("* EXCEPT (shard)", "'other' AS shard")
    for invalid_calls in (
        calls.limit(0),
        calls.union(calls),
        calls.unionByName(unmatched_calls),
    ):
        with pytest.raises(Refused, match="span_conservation"):
            require_matching_span_counts(sessions, invalid_calls)


def test_sql_string_literals_escape_special_characters(spark):
    special_values = ["it's", "back\\slash", "${spark.app.name}", "') OR true --"]
    df = spark.createDataFrame(
        [(name,) for name in [*special_values, "other", None]], "name string"
    )
    counts = count_violations(
        df, {"known": f"name IN ({', '.join(map(sql_text, special_values))})"}
    )
    assert collect_sorted_rows(counts, "violating_rows") == [(2,)]


def test_all_failed_mart_assertions_are_reported(spark, card):
    attempts = price(make_attempts_df(spark, [make_call("a"), make_retry("a")]), card)
    marts = {name: build(attempts) for name, build in MARTS.items()}
    require_passed(check_marts(marts, expected_sessions=1))

    def overwrite_column(mart_name, column, value):
        marts[mart_name] = marts[mart_name].selectExpr(
            f"* EXCEPT ({column})", f"{value} AS {column}"
        )

    overwrite_column(names.COST_MART, "total_cost_usd", "DOUBLE(NULL)")
    overwrite_column(names.ANOMALY_MART, "is_anomaly", "true")
    results = check_marts(marts, expected_sessions=2)
    assert results.count() == 17
    assert collect_sorted_rows(results.filter("NOT passed"), "assertion") == [
        ("all_sessions_counted",),
        ("anomaly_needs_deviation",),
        ("anomaly_needs_reliable_baseline",),
        ("total_cost_usd_not_null",),
    ]
    with pytest.raises(Refused, match="cost_per_success_mart.total_cost_usd_not_null"):
        require_passed(results)
