"""Test the data marts against hand-calculated expected values."""

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import make_attempts_df, make_call, fields_for_cost, make_retry, text
from tracecost.operators import marts
from tracecost.operators.pricing import price
from tracecost.reports.trends import calendar_cost_anomalies


@pytest.fixture
def priced(spark, card):
    return lambda rows: price(make_attempts_df(spark, rows), card)


def make_daily_calls(ratios, every=1):
    """Build one call per cost-per-success ratio, ``every`` days apart; None produces a failed call."""
    return [
        make_call(
            "c",
            start_time=text(days=n * every),
            status_code=1 if usd else 2,
            **fields_for_cost(usd or 1),
        )
        for n, usd in enumerate(ratios)
    ]


def test_cost_per_success_with_and_without_wasted_spend(priced):
    rows = [
        make_call("a", **fields_for_cost(2)),
        make_call("b", **fields_for_cost(4)),
        make_call("c", status_code=2, **fields_for_cost(1)),
        {**make_retry("a", **fields_for_cost(0.5)), "status_code": 1},
        make_call("d", status_code=None, harness="steady", **fields_for_cost(1)),
    ]
    assert collect_sorted_rows(marts.cost_per_success(priced(rows))) == [
        ("small", "shaky", 7.5, 6, 2, 4, 0.5, 3.75, 3),
        ("small", "steady", 1, 0, 0, 1, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("ratios", "mean", "deviation", "is_anomaly"),
    [
        ([1, 2, 3, 10], 2, 1, True),
        ([1, 2, 3, 4], 2, 1, False),
        ([0.1, 0.2, 0.3, 0.4], 0.2, 0.1, False),
        ([0.1, 0.2, 0.3, 0.400001], 0.2, 0.1, True),
        ([10, 11, 12, 1], 11, 1, True),
        ([0.1, 0.1, 0.1, 50], 0.1, 0, False),
        ([1, None, 3, 10], 2, 2**0.5, True),
        ([1, 2, 3, None], 2, 1, False),
        ([1, 2, 50], 1.5, 0.5**0.5, False),
    ],
)
def test_cost_anomalies_compares_last_day_to_rolling_baseline(
    priced, ratios, mean, deviation, is_anomaly
):
    daily_rows = (
        marts.cost_anomalies(priced(make_daily_calls(ratios)))
        .orderBy("call_date")
        .collect()
    )
    assert [row.baseline_unreliable for row in daily_rows] == [
        n < 3 for n in range(len(ratios))
    ]
    last_day = daily_rows[-1]
    assert (last_day.rolling_7day_mean, last_day.rolling_7day_stddev) == pytest.approx(
        (mean, deviation)
    )
    assert last_day.is_anomaly is is_anomaly


def test_lookback_window_is_six_rows_for_mart_and_seven_days_for_calendar_report(
    priced,
):
    attempts = priced(make_daily_calls([1] * 8, every=3))
    row_window_sizes = collect_sorted_rows(
        marts.cost_anomalies(attempts), "call_date", "days_in_window"
    )
    assert [days for _, days in row_window_sizes] == [0, 1, 2, 3, 4, 5, 6, 6]
    calendar_window_sizes = collect_sorted_rows(
        calendar_cost_anomalies(attempts), "call_date", "baseline_days"
    )
    assert [days for _, days in calendar_window_sizes] == [0, 1, 1, 1, 2, 2, 2] + [
        3,
        2,
        2,
    ] * 5


def test_reconciliation_ignores_synthetic_failures(priced):
    outcomes = [
        (True, [1, 1]),
        (True, [1, 2]),
        (False, [2, 0]),
        (False, [1]),
        (None, [1]),
        (True, [1]),
    ]
    rows = [
        make_call(
            f"c{task}-{n}", task_id=f"t{task}", success=success, status_code=status
        )
        for task, (success, statuses) in enumerate(outcomes)
        for n, status in enumerate(statuses)
    ]
    rows.append(make_retry("c5-0", task_id="t5"))
    assert collect_sorted_rows(marts.success_reconciliation(priced(rows))) == [
        (6, 3, 50.0)
    ]
    assert collect_sorted_rows(marts.success_reconciliation(priced(rows[-1:]))) == [
        (0, None, None)
    ]
