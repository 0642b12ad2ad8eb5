"""Report tests with hand-computed results covering ties, nulls, duplicates and boundary values.

The default model, small, costs 1 USD per million input tokens, and large costs 5.
"""

from datetime import date

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import (
    NAN,
    arrival,
    timestamp_at,
    make_call,
    fields_for_cost,
    make_retry,
    session,
    span,
    text,
    write_data_dir,
)
from tracecost.queries.catalog import QUERIES
from tracecost.sources.schemas import INPUT_PRICE_COL, OUTPUT_PRICE_COL

MILLION = 1_000_000


@pytest.fixture
def check(request, spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts the expected rows.

    The query is looked up by test name, so each test must be named ``test_<query name>``.
    """

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    def assert_query_result(expected: list[tuple], **tables) -> None:
        query = QUERIES[request.node.name.removeprefix("test_")]
        actual = collect_sorted_rows(query(spark, write_data_dir(tmp_path, **tables)))
        assert [tuple(map(approx_if_float, row)) for row in actual] == expected

    return assert_query_result


def spent(call_id: str, cost_usd: float, **fields) -> dict:
    return make_call(call_id, **fields_for_cost(cost_usd), **fields)


def make_timed_call(call_id: str, start: float, end: float, **fields) -> dict:
    return make_call(call_id, start_time=text(start), end_time=text(end), **fields)


def make_price_change(
    change_id: int, model: str, offset_seconds: float, input_price, output_price=1.0
) -> dict:
    base_fields = {
        "change_id": change_id,
        "model": model,
        "effective_from": timestamp_at(offset_seconds),
    }
    return {**base_fields, INPUT_PRICE_COL: input_price, OUTPUT_PRICE_COL: output_price}


def march_date(day: int) -> date:
    return date(2026, 3, day)


def test_anomaly_drivers(check):
    # The three baseline days have mean 2 and stddev 1, so 4 is at the threshold and 5 exceeds it.
    baseline = [
        spent(f"{model}{day}", day + 1, model=model, start_time=text(days=day))
        for model in ("small", "unrated")
        for day in range(3)
    ]
    last_day = {"start_time": text(days=3)}
    spike = [
        spent(name, cost, harness=name, **last_day)
        for name, cost in (("b", 1), ("a", 3), ("c", 9))
    ]
    other_attempts = [
        make_retry("c", harness="c", **fields_for_cost(2), **last_day),
        spent("x", 4, model="unrated", **last_day),
    ]
    check(
        [
            ("small", march_date(23), "a", 1, 1, 3, 2, 2),
            ("small", march_date(23), "b", 1, 1, 1, 2, 3),
            ("small", march_date(23), "c", 2, 1, 11, 2, 1),
        ],
        attempts=baseline + spike + other_attempts,
    )


def test_arrival_lateness(check):
    late_span = span("b", start_time=text(days=-3))
    check(
        [
            (march_date(21), 3, 1, 1, 86_400.5, march_date(17), 2),
            (march_date(22), 1, 1, 0, None, None, 0),
        ],
        arrivals=[
            arrival(1, "s", [span("a"), late_span], arrived_at=timestamp_at(days=1)),
            arrival(2, "s", [span("a")], arrived_at=timestamp_at(0.5, days=1)),
            arrival(3, None, [span("a", start_time="NaT"), None]),
            arrival(4, "t", None, arrived_at=timestamp_at(days=2)),
        ],
    )


def test_call_limit_tradeoff(check):
    # Ordered by start time, then ID, call b is sixth and the call with a null start time is seventh.
    long_task_calls = [
        *(spent(f"a{n}", 1) for n in range(5)),
        spent("b", 10),
        spent("0", 100, start_time=None),
    ]
    at_limit_calls = [spent(f"c{n}", 1, task_id="t2", success=None) for n in range(5)]
    check(
        [
            ("shaky", 5, 2, 1, 1, 1, 120, 110),
            *(("shaky", limit, 2, 1, 0, 0, 120, 0) for limit in (10, 25, 50, 100)),
        ],
        calls=long_task_calls + at_limit_calls * 2,
    )


def test_context_growth(check):
    def make_sized_call(call_id, input_tokens, **fields):
        return make_call(
            call_id,
            input_tokens=input_tokens,
            output_tokens=0.0,
            harness=None,
            **fields,
        )

    check(
        [(None, 1, 2, 0.002, 4000, None), (None, 2, 2, 0.002, 2000, -3000)],
        calls=[
            *[make_sized_call("b", 1000.0), make_sized_call("a", 4000.0)] * 2,
            make_sized_call("z", NAN, task_id="t2"),
            make_sized_call("c", 3000.0, task_id="t2", start_time="NaT"),
        ],
    )


def test_cost_per_solved_task(check):
    check(
        [("large", "shaky", 1, 0, 5, 0, None), ("small", "shaky", 2, 1, 9, 0.5, 9)],
        attempts=[
            *[spent("a", 1, status_code=2)] * 2,
            make_retry("a", **fields_for_cost(3)),
            spent("b", 4, task_id="t2", success=None),
            spent("c", 1, task_id="t2", success=None, model="large"),
            spent("d", 1, task_id="t3", model="half-priced"),
        ],
    )


def test_cost_success_frontier(check):
    results_by_harness = {
        "a": (2, True),
        "b": (2, True),
        "c": (3, True),
        "d": (2, False),
        "e": (1, None),
    }
    rows = [
        spent(name, cost, harness=name, success=success)
        for name, (cost, success) in results_by_harness.items()
    ]
    check(
        [
            (None, "small", "a", 1, 1, 2, True),
            (None, "small", "b", 1, 1, 2, True),
            (None, "small", "c", 1, 1, 3, False),
            (None, "small", "d", 1, 0, 2, False),
            (None, "small", "e", 1, 0, 1, True),
            ("other", "small", "shaky", 1, 0, 9, True),
        ],
        attempts=[*rows, spent("f", 9, benchmark="other", success=False)],
    )


def test_costliest_tasks(check):
    tied_attempts = [
        spent(name, 1, task_id=name, success=None) for name in "abcdefghijZ"
    ]
    tied_ranks = enumerate("Zabcdefgh", start=2)
    check(
        [
            ("small", "shaky", 1, "t1", 3, 1.5, 0.5, True),
            *(
                ("small", "shaky", rank, name, 1, 1, 0, False)
                for rank, name in tied_ranks
            ),
        ],
        attempts=[
            *tied_attempts,
            *[spent("x", 0.5)] * 2,
            make_retry("x", **fields_for_cost(0.5)),
        ],
    )


def test_failure_streaks(check):
    statuses = {"a": 2, "b": None, "c": 1, "d": 2, "e": 1, "f": 0}
    rows = [
        spent(call_id, 1, status_code=status) for call_id, status in statuses.items()
    ]
    check(
        [("t1", 1, "a", 2, 2, True), ("t1", 6, "f", 2, None, False)],
        calls=[
            *rows,
            *rows,
            make_call("0", status_code=2, start_time=None, model="new"),
        ],
    )


def test_finish_reason_spend(check):
    def make_finished_span(finish_reasons, output_tokens, max_tokens):
        attributes = {
            "gen_ai.response.finish_reasons": finish_reasons,
            "gen_ai.request.max_tokens": max_tokens,
        }
        return span("a", tokens=(MILLION, output_tokens), attributes=attributes)

    spans = [
        make_finished_span(["Stop", "stop", "length"], 50, 50),
        make_finished_span(["STOP"], 49, 50),
        make_finished_span([None], None, 0),
    ]
    check(
        [
            ("small", None, 1, 0, 1, 0),
            ("small", "length", 1, 50, 1.0001, 1),
            ("small", "stop", 2, 99, 2.000198, 1),
        ],
        sessions=[session("s", [*spans, None])],
    )


def test_implied_token_prices(check):
    def make_usage_span(model, input_millions, output_millions):
        return span("a", model, (input_millions * MILLION, output_millions * MILLION))

    check(
        [("new", 1, None, None, None, None), ("small", 2, 3, 4, 1, 2)],
        sessions=[
            session("s1", [make_usage_span("small", 1, 0)] * 2, agent_cost=6.0),
            session("s2", [make_usage_span("small", 1, 2)], agent_cost=11.0),
            session(
                "mixed",
                [make_usage_span("small", 1, 1), make_usage_span("large", 1, 1)],
                agent_cost=1.0,
            ),
            session("free", [make_usage_span("small", 1, 1)], agent_cost=0.0),
            session("unknown", [make_usage_span("small", 1, 1)], agent_cost=NAN),
            session("alone", [make_usage_span("new", 1, 1)], agent_cost=1.0),
        ],
    )


def test_long_context_pricing(check):
    def make_prompt_call(model, input_tokens):
        return make_call("a", model=model, input_tokens=input_tokens, output_tokens=0.0)

    check(
        [
            ("large", "shaky", 3, 1, 2.000005, 3.00001),
            ("small", "shaky", 1, 1, 0.3, 0.3),
        ],
        attempts=[
            *(make_prompt_call("large", n) for n in (200_000.0, 200_001.0, NAN)),
            make_prompt_call("small", 3e5),
        ],
    )


def test_mismatch_rate_trend(check):
    def make_task_call(task_id, day, **fields):
        return make_call(task_id, task_id=task_id, start_time=text(days=day), **fields)

    check(
        [
            (march_date(20), 2, 1, 50, None),
            (march_date(27), 1, 1, 100, 50),
            (march_date(28), 1, 0, 0, 100),
        ],
        attempts=[
            *(make_task_call("a", 0), make_retry("a", task_id="a")),
            *(
                make_task_call("b", 0),
                make_call("b2", task_id="b", start_time=None, status_code=2),
            ),
            make_task_call("c", 7, success=None),
            make_task_call("d", 8, success=False, status_code=2),
            make_call("e", task_id="undated", start_time="NaT"),
        ],
    )


def test_observed_failure_rates(check):
    check(
        [
            ("harness", "other", None, 1, 1, 1, None),
            ("harness", "shaky", None, 3, 1, 1 / 3, 0.3),
            ("model", None, "small", 4, 2, 0.5, 0.1),
            ("pair", "other", "small", 1, 1, 1, None),
            ("pair", "shaky", "small", 3, 1, 1 / 3, None),
        ],
        calls=[
            *[make_call("a")] * 2,
            make_call("b", status_code=None),
            make_call("c", harness="other", status_code=0),
            make_call("d", harness=None),
            make_call("e", model=None),
        ],
    )


def test_price_attempts_as_of(check):
    check(
        [
            ("a_attempt_0", "small", None, 1),
            *[("a_attempt_1", "small", 2, 4)] * 2,
            ("b_attempt_1", "small", 2, 4),
            ("c_attempt_1", "small", None, 1),
            ("d_attempt_1", "new", None, None),
        ],
        attempts=[
            make_retry("a", **fields_for_cost(1), start_time=text(-0.000001)),
            *[spent("a", 1)] * 2,
            spent("b", 1, start_time=text(60)),
            spent("c", 1, start_time="NaT"),
            spent("d", 1, model="new"),
        ],
        changes=[
            make_price_change(2, "small", 0, 4.0),
            make_price_change(1, "small", 0, 3.0),
            make_price_change(3, "small", 9, None),
        ],
    )


def test_prompt_size_profile(check):
    def make_prompt_call(message_length, input_tokens, **fields):
        return make_call(
            "a",
            input_message_length=message_length,
            input_tokens=input_tokens,
            output_tokens=0.0,
            **fields,
        )

    check(
        [
            ("small", True, 0, 1, 0, 0.001, None),
            ("small", True, 3, 2, 1, 0.000333, 3),
            ("small", True, 4, 1, 0, 0.00025, 4),
        ],
        calls=[
            make_prompt_call(0, 1e3),
            make_prompt_call(999, 333.0),
            make_prompt_call(100, NAN, status_code=None),
            make_prompt_call(1000, 250.0),
        ],
    )


def test_provider_billing_check(check):
    check(
        [
            ("free", "north", "north", True, 1, 0, None),
            ("safe", None, None, False, 1, 0.1303, 1),
            ("small", "North", "north", False, 1, 6, 0.75),
            ("small", "north", "north", True, 2, 2, 0.25),
        ],
        attempts=[
            *(
                spent("a", 1),
                make_retry("a", **fields_for_cost(1)),
                spent("b", 6, provider="North"),
            ),
            *(spent("c", 1, model="safe", provider=None), make_call("d", model="free")),
        ],
    )


def test_provider_load_peaks(check):
    # Call c starts just as a ends and exactly a minute after a starts, so no metric at c includes a.
    calls_across_midnight = [
        make_timed_call("a", -30, 30),
        make_timed_call("b", 0, 100),
        make_timed_call("c", 30, 40),
    ]
    check(
        [
            (None, march_date(20), 1, 0, 1, 100),
            ("north", march_date(19), 1, 1, 1, 1100),
            ("north", march_date(20), 2, 2, 2, 2200),
        ],
        calls=[
            *calls_across_midnight * 2,
            make_timed_call("d", 5, 5, provider=None, input_tokens=NAN),
            make_call("e", start_time=None),
        ],
    )


def test_provider_spend_statement(check):
    undated_totals = (1, 0, 100, 0.0002, 0)
    dated_totals = (1, MILLION, 0, 1, 2)
    check(
        [
            (0, None, None, None, 2, MILLION, 100, 1.0002, 2),
            (1, None, None, None, *undated_totals),
            (1, march_date(1), None, None, *dated_totals),
            (2, None, None, None, *undated_totals),
            (2, march_date(1), "north", None, *dated_totals),
            (3, None, None, "small", *undated_totals),
            (3, march_date(1), "north", "small", *dated_totals),
        ],
        attempts=[
            spent("a", 1, start_time="2026-04-01T01:00:00+02:00"),
            make_retry("a", **fields_for_cost(2)),
            make_call("b", start_time="NaT", provider=None, input_tokens=NAN),
        ],
    )


def test_rate_card_impact(check):
    check(
        [
            ("free", "shaky", 1, None, 0, 0, None),
            ("new", "shaky", 1, 6, None, 7, None),
            ("small", "shaky", 2, 2, 2, 6, 3),
        ],
        attempts=[
            spent("a", 1, model=model) for model in ("small", "small", "new", "free")
        ],
        changes=[
            *(
                make_price_change(1, "small", 9e6, 2.0),
                make_price_change(2, "small", 9e6, 3.0),
                make_price_change(3, "small", 0, 9.0),
            ),
            *(
                make_price_change(4, "small", 9e7, 9.0, None),
                make_price_change(6, "new", 0, 7.0),
            ),
        ],
    )


def test_repeated_attempts_overcount(check):
    check(
        [("large", "shaky", 1, 1, 0, 5, 0), ("small", "shaky", 4, 2, 1, 3, 4)],
        attempts=[
            *[spent("a", 2)] * 3,
            make_retry("a", **fields_for_cost(1)),
            spent("b", 1, model="large"),
        ],
    )


def test_reported_vs_computed_cost(check):
    one_dollar_span = span("a", tokens=(MILLION, None))
    check(
        [
            ("empty", 2, None, 0, 0, 0, 0, 0),
            ("free", 0, None, 1, 1, MILLION, 1, None),
            ("twice", 4, 7, 2, 2, 2 * MILLION, 2, 0.5),
            ("unpriced", 1, None, 2, 1, MILLION + 1100, None, None),
        ],
        sessions=[
            session("empty", None, agent_cost=2.0),
            session("free", [one_dollar_span], agent_cost=0.0),
            session(
                "twice",
                [one_dollar_span, None, one_dollar_span],
                agent_cost=4.0,
                total_tokens=7,
            ),
            session("unpriced", [one_dollar_span, span("b", "new")], agent_cost=1.0),
        ],
    )


def test_retry_formula_sensitivity(check):
    # The mean model failure rate is 0.7 / 6, so the relative risk is 3 for large and 0 for safe.
    flaky_harness = "it's {flaky}"
    check(
        [
            (flaky_harness, "large", "averaged", 2, 0.475, 0.95, 4.75),
            (flaky_harness, "large", "clipped", 2, 0.95, 1.9, 9.5),
            (flaky_harness, "large", "unclipped", 2, 0.95, 1.9, 9.5),
            ("shaky", "large", "averaged", 1, 0.325, 0.325, 1.625),
            ("shaky", "large", "clipped", 1, 0.6, 0.6, 3),
            ("shaky", "large", "unclipped", 1, 0.9, 0.9, 4.5),
            ("shaky", "safe", "averaged", 1, 0.15, 0.15, 0),
            ("shaky", "safe", "clipped", 1, 0.15, 0.15, 0),
            ("shaky", "safe", "unclipped", 1, 0, 0, 0),
        ],
        calls=[
            *[spent("a", 1, model="large", harness=flaky_harness)] * 2,
            spent("b", 1, model="large"),
            make_call("c", model="safe", input_tokens=NAN),
            make_call("d", model="unrated"),
        ],
    )


def test_retry_hash_comparison(check):
    # The injection probability is 0.257. The CRC32 and xxHash draws are 0.164 and 0.206 for c1,
    # 0.700 and 0.236 for c2, 0.766 and 0.557 for c3, and 0.144 and 0.907 for c9.
    rows = [spent("c1", 1), *[spent("c2", 2)] * 2, spent("c3", 10), spent("c9", 100)]
    check(
        [("small", 5, 2, 3, 1, 216, 120)],
        calls=[*rows, make_call("c5", harness="other")],
    )


def test_retry_overhead_by_error(check):
    def make_failed_attempt(call_id, start, error_type="timeout"):
        return make_retry(
            call_id, **fields_for_cost(1), start_time=text(start), error_type=error_type
        )

    check(
        [("small", None, 1, 1, 0, None, None), ("small", "timeout", 3, 3, 2, 6.5, 4)],
        attempts=[
            *(make_call(call_id) for call_id in "aabc"),
            *(
                make_failed_attempt("a", -2.5),
                make_failed_attempt("a", -2.5),
                make_failed_attempt("b", -4),
                make_failed_attempt("c", 0),
            ),
            make_failed_attempt("alone", -1, None),
        ],
    )


def test_run_cost_summary(check):
    missing_times = {"start_time": None, "end_time": "NaT"}
    check(
        [
            (None, 1, 0, 1, 1, 1, 0, None, None, None),
            ("r1", 2, 1, 2, 4, 9, 2, 9, timestamp_at(-5), timestamp_at(30)),
        ],
        attempts=[
            *(spent("a", 1), spent("a", 1), make_retry("a", **fields_for_cost(2))),
            spent("b", 1, task_id="t2", model="large", success=None, **missing_times),
            spent("c", 1, task_id="t3", run_id=None, success=False, **missing_times),
        ],
    )


def test_session_wall_clock(check):
    overlapping_calls = [
        make_timed_call("a", 0, 10),
        make_timed_call("b", 2, 4),
        make_timed_call("c", 8, 12, execution_time=10.0),
    ]
    check(
        [
            ("t1", 5, 4, 10, 20 * MILLION, 12 * MILLION, 16 * MILLION, 2),
            ("t2", 1, 0, None, None, None, None, None),
        ],
        calls=[
            *overlapping_calls * 2,
            *(make_timed_call("instant", 20, 20), make_timed_call("reversed", 50, 40)),
            make_call("x", task_id="t2", end_time=None, execution_time=NAN),
        ],
    )


def test_spend_by_outcome(check):
    check(
        [
            ("free", "shaky", 0, 0, 0, 0, 0, 0, None),
            ("small", "shaky", 1, 2, 8, 5, 16, 32, 0.25),
        ],
        attempts=[
            *(
                make_retry("a", **fields_for_cost(1)),
                spent("b", 2, status_code=None),
                *[spent("a", 4)] * 2,
            ),
            *(
                spent("c", 5, success=False),
                spent("d", 16, success=None),
                make_call("e", model="free"),
            ),
        ],
    )


def test_spend_concentration(check):
    # With 101 tasks, the top two share a bucket. The costliest is 100 USD, half of total spend.
    check(
        [
            (1, 2, 101, 1, 100, 0.505),
            *((n, 1, 1, 1, 1, (100 + n) / 200) for n in range(2, 101)),
        ],
        attempts=[
            *(spent(f"c{n}", 1, task_id=f"u{n}") for n in range(100)),
            *[spent("a", 50)] * 2,
        ],
    )


def test_top_cost_groups(check):
    tied_attempts = [spent(name, 5, harness=name) for name in "abcdefghijklmnopqrsZ"]
    other_attempts = [
        spent("x", 1, model="large", harness="z", status_code=2),
        make_retry("y", **fields_for_cost(6)),
    ]
    tied_ranks = enumerate("Zabcdefghijklmnopq", start=3)
    check(
        [
            (1, "small", "shaky", 6, 6, 0),
            (2, "large", "z", 5, 0, 0),
            *((rank, "small", name, 5, 0, 1) for rank, name in tied_ranks),
        ],
        attempts=tied_attempts + other_attempts,
    )
