"""Daily spend forecasts per model, for budgeting."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tracecost.operators.marts import daily_totals
from tracecost.sources.storage import materialize

HALF_LIFE_DAYS = 7
# Shrink weekday factors towards 1 with this many pseudo-observations to dampen outliers.
_WEEKDAY_PRIOR_DAYS = 1
# Z-score for a two-sided 80% interval.
_Z_80 = 1.2816


def daily_spend_forecast(
    attempts: DataFrame,
    as_of: datetime.date | None = None,
    horizon_days: int = 7,
    history_days: int = 28,
) -> DataFrame:
    """Forecast daily spend after ``as_of`` (default: the latest call date) with an 80% interval.

    The forecast is an exponentially weighted level times a day-of-week seasonal factor. A model's
    history starts on its first day with calls, and later days without calls are zero-filled, so a
    retired model's forecast decays to 0. The prediction interval is based on in-sample residuals.
    """
    daily = daily_totals(attempts).selectExpr(
        "model", "call_date", "DOUBLE(daily_total_cost) cost"
    )
    daily = materialize(daily, "daily-spend")
    as_of_col = lit(as_of) if as_of else daily.select(F.max("call_date")).scalar()
    history = daily.withColumn("today", as_of_col).selectExpr(
        "*", "datediff(call_date, today) AS day"
    )
    history = history.filter("day <= 0")

    date_spine = (
        history.groupBy("model", "today")
        .agg(expr(f"greatest(min(day), {1 - history_days:d}) AS first_day"))
        .selectExpr(
            "model", "today", f"explode(sequence(first_day, {horizon_days:d})) AS day"
        )
        .join(history.select("model", "day", "cost"), ["model", "day"], "left")
        .selectExpr(
            "model",
            "day",
            "date_add(today, day) AS forecast_date",
            "IF(day <= 0, coalesce(cost, 0), NULL) AS cost",
            f"IF(day <= 0, pow(2, day / {HALF_LIFE_DAYS}), NULL) AS weight",
        )
    )
    by_model = "OVER (PARTITION BY model)"
    by_weekday = "OVER (PARTITION BY model, dayofweek(forecast_date))"
    normalized_spend = f"try_divide(sum(cost) {by_weekday}, avg(cost) {by_model})"
    observed_days = f"count(cost) {by_weekday}"
    prior_days = _WEEKDAY_PRIOR_DAYS
    factor = f"coalesce(({normalized_spend} + {prior_days}) / ({observed_days} + {prior_days}), 1)"
    level = (
        f"try_divide(sum(weight * cost) {by_model}, sum(weight * factor) {by_model})"
    )
    # In-sample residuals understate forecast error, so inflate the variance by the parameter count.
    num_params = "least(history_days / 2, 7)"
    variance = f"""sum(weight * pow(cost - expected, 2)) {by_model} / sum(weight) {by_model}
        * (history_days + {num_params}) / (history_days - {num_params})"""
    return (
        date_spine.selectExpr(
            "*", f"{factor} AS factor", f"count(cost) {by_model} AS history_days"
        )
        .selectExpr("*", f"greatest({level} * factor, 0) AS expected")
        .selectExpr(
            "*", f"IF(history_days > 1, {_Z_80} * sqrt({variance}), expected) AS margin"
        )
        .filter("day > 0")
        .selectExpr(
            "model",
            "forecast_date",
            "day AS days_ahead",
            "expected AS forecast_cost_usd",
            "greatest(expected - margin, 0) AS low_cost_usd",
            "expected + margin AS high_cost_usd",
            "history_days",
        )
    )
