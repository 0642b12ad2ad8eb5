"""Jobs that must remember every attempt, because a copy or a partner may come at any later time.

Without a watermark that memory grows with the data, so it is a narrow Parquet table, the ledger,
rather than executor state. The result is published before the ledger, so a batch that is cut off
in between finds the same attempts new when it comes again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tracecost.functions.money import COST
from tracecost.functions.outcomes import REAL, SYNTHETIC
from tracecost.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from tracecost.operators.lookups import semi_join_on_key
from tracecost.operators.pricing import price
from tracecost.operators.running import (
    running_row_number,
    running_usd,
    with_running_aggregates,
)
from tracecost.operators.slices import Slices
from tracecost.operators.spans import filter_dated_calls
from tracecost.settings import Calibration
from tracecost.sources import schemas
from tracecost.sources.days import replace_rows_by_key
from tracecost.sources.tables import Table
from tracecost.streaming.landing import MicroBatch, LandingZone

_MAX_LISTED_DATES = 1_000


def _filter_to_nearby_dates(
    known: DataFrame, rows: DataFrame, margin_days: int = 0
) -> DataFrame:
    """At least the known attempts on the dates of ``rows``. Parquet statistics skip the others."""
    around = f"explode(sequence({-margin_days}, {margin_days})) AS later"
    dates = (
        rows.selectExpr("call_date", around)
        .selectExpr("date_add(call_date, later)")
        .distinct()
    )
    listed = [date for (date,) in dates.take(_MAX_LISTED_DATES + 1)]
    if len(listed) > _MAX_LISTED_DATES:
        return known
    return known.filter(col("call_date").isin(listed))


def _process_new_attempts(
    landing: LandingZone,
    attempts: DataFrame,
    ledger: Table,
    result: Table,
    update: Callable[[DataFrame, DataFrame, str], None],
) -> None:
    """Have ``update(new attempts, known attempts, batch id)`` publish a result, repeatably."""

    def apply(batch: MicroBatch) -> None:
        if batch.id in ledger.partitions():
            return
        known = ledger.read_or_empty(attempts.schema)
        unseen = batch.rows.distinct()
        if ledger.exists():
            # A copy has the date of its original, so only the batch's dates need to be searched.
            unseen = unseen.join(
                _filter_to_nearby_dates(known, batch.rows), "attempt_id", "anti"
            )
        new = ledger.stage(unseen.sortWithinPartitions("call_date"))
        update(new.rows, known, batch.id)
        ledger.append_batch(new, batch.id)

    landing.drain(attempts, apply, ledger)


def find_budget_crossings(attempts: DataFrame, budget_usd: float) -> DataFrame:
    """Of distinct, dated, priced attempts, each task's first that takes it over the budget."""
    slices = Slices.plan(attempts, ["task_id"], ["start_time", "attempt_id"])
    running = {"attempt_no": running_row_number(), "spent_usd": running_usd()}
    first = "min(struct(attempt_no, attempt_id, start_time, spent_usd)) AS crossing"
    return (
        with_running_aggregates(attempts, slices, running)
        .filter(f"spent_usd > {budget_usd}D")
        .groupBy("task_id")
        .agg(expr(first))
        .selectExpr(
            "task_id",
            "crossing.attempt_id",
            "crossing.attempt_no",
            "crossing.start_time AS crossed_at",
            "crossing.spent_usd",
        )
    )


def budget_alerts_stream(
    landing: LandingZone,
    alerts: Table,
    ledger: Table,
    card: DataFrame,
    budget_usd: float = 1.0,
) -> None:
    """Keep one alert per task that went over budget. A late attempt can move or withdraw it."""
    # The days on which each task ran, so that its history is sought only on those.
    task_days = ledger.beside("task_days")

    def recheck_tasks(new: DataFrame, known: DataFrame, batch_id: str) -> None:
        if ledger.exists():
            days = semi_join_on_key(
                task_days.read(), new, "task_id", spread_by="call_date"
            )
            known = semi_join_on_key(
                _filter_to_nearby_dates(known, days),
                new,
                "task_id",
                spread_by="attempt_id",
            )
        task_days.append_batch(new.select("task_id", "call_date").distinct(), batch_id)
        crossings = find_budget_crossings(new.unionByName(known), budget_usd)
        dated = crossings.selectExpr("*", f"{utc_date('crossed_at')} AS alert_date")
        replace_rows_by_key(
            alerts, task_days.read(batch_id).select("task_id"), dated, "alert_date"
        )

    priced = filter_dated_calls(price(landing.read(schemas.ATTEMPTS_SCHEMA), card))
    attempts = priced.select("attempt_id", "task_id", "start_time", "call_date", COST)
    _process_new_attempts(landing, attempts, ledger, alerts, recheck_tasks)


def match_retries_to_calls(
    retries: DataFrame, real_calls: DataFrame, within_seconds: float
) -> DataFrame:
    """Match distinct, dated retries with the real calls of the same id that start near them.

    The join key includes a slot of time, so attempts that share an id but lie far apart neither
    meet nor burden one task. A slot is as long as a retry's reach, which thus touches two.
    """
    reach = round(within_seconds * MICROS_PER_SECOND)

    def slot(offset: int) -> str:
        return f"(unix_micros(start_time) + {offset}L) DIV {max(2 * reach, 1)}L"

    left = retries.selectExpr(
        "attempt_id AS retry_attempt_id",
        "call_id",
        "start_time AS retry_start",
        "end_time AS retry_end",
        f"explode(sequence({slot(-reach)}, {slot(reach)})) AS slot",
    )
    right = real_calls.selectExpr(
        "attempt_id AS real_attempt_id",
        "call_id",
        "start_time AS real_start",
        f"{slot(0)} AS slot",
    )
    buffer = micros_between("retry_end", "real_start")
    return (
        left.join(right, ["call_id", "slot"])
        .filter(f"abs({micros_between('retry_start', 'real_start')}) <= {reach}L")
        .selectExpr(
            "retry_attempt_id",
            "real_attempt_id",
            "call_id",
            "retry_start",
            "real_start",
            f"{buffer} AS buffer_micros",
            f"({buffer} <= 0) IS TRUE AS is_inverted",
        )
    )


def retry_pairing_stream(
    landing: LandingZone,
    pairs: Table,
    ledger: Table,
    calibration: Calibration = Calibration(),
) -> None:
    """Append each pair of a retry and its real call once, when the second of the two arrives."""
    longest_lead = (
        calibration.retry_duration_seconds[1] + calibration.retry_buffer_seconds[1]
    )

    def append_pairs(new: DataFrame, known: DataFrame, batch_id: str) -> None:
        if ledger.exists():
            known = _filter_to_nearby_dates(
                known, new, margin_days=int(longest_lead // 86_400) + 1
            )
        all_real = new.unionByName(known).filter(REAL)
        of_new_retries = match_retries_to_calls(
            new.filter(SYNTHETIC), all_real, longest_lead
        )
        of_known_retries = match_retries_to_calls(
            known.filter(SYNTHETIC), new.filter(REAL), longest_lead
        )
        pairs.append_batch(of_new_retries.union(of_known_retries), batch_id)

    attempts = filter_dated_calls(landing.read(schemas.ATTEMPTS_SCHEMA)).select(
        "attempt_id", "call_id", "start_time", "end_time", "call_date", SYNTHETIC
    )
    _process_new_attempts(landing, attempts, ledger, pairs, append_pairs)
