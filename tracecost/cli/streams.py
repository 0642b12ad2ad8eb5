"""CLI commands that incrementally process new files in a landing directory, then exit."""

from __future__ import annotations

from argparse import Namespace

from tracecost.cli.context import WAREHOUSE, Context, argument, command
from tracecost.sources.tables import Table, get_database_location
from tracecost.streaming import attempts, bursts, monitors, sessions
from tracecost.streaming.landing import LandingZone

_STREAM_ARGS = (
    argument("source", "folder in which Parquet files land"),
    WAREHOUSE,
    argument("table", "name of the table to keep current"),
    argument(
        "--checkpoint", "where to keep progress (default: in the database's folder)"
    ),
    argument(
        "--max-files",
        "files per batch",
        type=int,
        default=LandingZone.max_files_per_batch,
    ),
)


def _set_up_stream(job: Context, options: Namespace) -> tuple[LandingZone, Table]:
    table = job.warehouse.table(options.table)
    db_location = get_database_location(job.spark, job.warehouse.database)
    checkpoint = options.checkpoint or f"{db_location}/_progress/{options.table}"
    return LandingZone(job.spark, options.source, checkpoint, options.max_files), table


@command(
    *_STREAM_ARGS,
    argument("--full-refresh", "start again from nothing", action="store_true"),
)
def stream_sessions(job: Context, options: Namespace) -> None:
    """Append each new session file to a raw table exactly once."""
    row_count = sessions.ingest_stream(
        *_set_up_stream(job, options), full_refresh=options.full_refresh
    )
    print(f"{options.table}: {row_count} rows")


@command(*_STREAM_ARGS)
def stream_unique_sessions(job: Context, options: Namespace) -> None:
    """Deduplicate incoming sessions, keeping the first delivery of each."""
    sessions.deduplicate_sessions_stream(*_set_up_stream(job, options))


@command(*_STREAM_ARGS)
def stream_attempts(job: Context, options: Namespace) -> None:
    """Transform new sessions into priced attempts, writing invalid calls to TABLE_quarantine."""
    quarantine_table = job.warehouse.table(f"{options.table}_quarantine")
    sessions.attempts_stream(
        *_set_up_stream(job, options), quarantine_table, job.rates, job.card
    )


@command(*_STREAM_ARGS)
def stream_daily_costs(job: Context, options: Namespace) -> None:
    """Update each model's daily cost per success from new attempts."""
    monitors.daily_cost_stream(*_set_up_stream(job, options), job.card)


@command(*_STREAM_ARGS)
def stream_failure_alerts(job: Context, options: Namespace) -> None:
    """Update each model's failure rate over sliding one-hour windows from new calls."""
    monitors.failure_alerts_stream(*_set_up_stream(job, options), job.rates)


@command(*_STREAM_ARGS)
def stream_run_bursts(job: Context, options: Namespace) -> None:
    """Update each run's activity bursts from new calls."""
    bursts.run_bursts_stream(*_set_up_stream(job, options), job.card)


@command(
    *_STREAM_ARGS,
    argument("--budget", "USD per task (default 1)", type=float, default=1.0),
)
def stream_budget_alerts(job: Context, options: Namespace) -> None:
    """Maintain one alert per task whose cumulative attempt cost exceeds the budget."""
    ledger = job.warehouse.table(f"{options.table}_ledger")
    attempts.budget_alerts_stream(
        *_set_up_stream(job, options), ledger, job.card, options.budget
    )


@command(*_STREAM_ARGS)
def stream_retry_pairs(job: Context, options: Namespace) -> None:
    """Match incoming retries to their real calls."""
    ledger = job.warehouse.table(f"{options.table}_ledger")
    attempts.retry_pairing_stream(*_set_up_stream(job, options), ledger)


COMMANDS = (
    stream_sessions,
    stream_unique_sessions,
    stream_attempts,
    stream_daily_costs,
    stream_failure_alerts,
    stream_run_bursts,
    stream_budget_alerts,
    stream_retry_pairs,
)
