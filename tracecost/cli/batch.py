"""Commands that run batch jobs."""

from __future__ import annotations

from argparse import Namespace

from tracecost import names
from tracecost.cli.context import (
    EXPECTED_ROWS,
    SEED,
    SOURCE,
    TARGET,
    WAREHOUSE,
    Context,
    argument,
    command,
)
from tracecost.errors import Refused
from tracecost.functions.money import COST
from tracecost.operators.retries import FILE_POLICY, TABLE_POLICY
from tracecost.operators.spans import LIGHT_FIELDS
from tracecost.plans import attempts, file_stages, increments, ingest, marts, refresh
from tracecost.plans.deliveries import IncrementalWarehouse
from tracecost.quality.marts import require_passed
from tracecost.sources.files import read_stage
from tracecost.sources.tables import Table

_SESSIONS_TABLE_ARG = argument(
    "--table", "name of the sessions table", default=names.SESSIONS
)
_START_FROM_ARG = argument(
    "--start-from", "first rebuild the table from these accepted sessions"
)


@command(SOURCE, WAREHOUSE, SEED)
def refresh_warehouse(job: Context, options: Namespace) -> None:
    """Load sessions, build attempts, then rebuild and test the marts."""
    policy = job.seeded(TABLE_POLICY)
    refresh.refresh_warehouse(
        job.warehouse, options.source, job.rates, job.card, policy=policy
    )
    job.show(names.COST_MART, job.warehouse.table(names.COST_MART).read())


@command(SOURCE, WAREHOUSE, _SESSIONS_TABLE_ARG, EXPECTED_ROWS)
def ingest_sessions(job: Context, options: Namespace) -> None:
    """Overwrite the sessions table from raw session files, enforcing its constraints."""
    row_count = ingest.ingest_sessions(
        job.warehouse,
        options.source,
        job.rates.harnesses,
        table_name=options.table,
        expected_rows=options.expected_rows,
    )
    print(f"{options.table}: {row_count} rows")


@command(WAREHOUSE, _SESSIONS_TABLE_ARG, SEED, EXPECTED_ROWS)
def build_attempts(job: Context, options: Namespace) -> None:
    """Rebuild the attempts and audit tables from the sessions table."""
    row_count = attempts.build_attempts(
        job.warehouse,
        job.rates,
        job.card,
        sessions_table=options.table,
        policy=job.seeded(TABLE_POLICY),
        expected_rows=options.expected_rows,
    )
    print(f"{names.ATTEMPTS}: {row_count} rows")


@command(
    WAREHOUSE,
    argument(
        "--attempts",
        "attempt files, priced or not, to use instead of the attempts table",
    ),
    argument(
        "--expected-sessions", "default: the distinct tasks of the attempts", type=int
    ),
)
def build_marts(job: Context, options: Namespace) -> None:
    """Rebuild the three marts and fail if any data quality assertion fails."""
    if options.attempts:
        attempts_df = read_stage(job.spark, options.attempts)
    else:
        attempts_df = job.warehouse.table(names.ATTEMPTS).read()
    rate_card = None if COST in attempts_df.columns else job.card
    assertions_df = marts.build_and_test_marts(
        job.warehouse,
        attempts_df,
        card=rate_card,
        expected_sessions=options.expected_sessions,
    )
    job.show("assertions", assertions_df)
    require_passed(assertions_df)


@command(WAREHOUSE, argument("view", "catalog name of the view, as [database.]name"))
def publish_view(job: Context, options: Namespace) -> None:
    """Create or replace the restricted analyst view over the attempts table."""
    marts.publish_analyst_view(job.warehouse.table(names.ATTEMPTS), options.view)


@command(
    argument("sessions", "catalog table of sessions, as [database.]name"),
    WAREHOUSE,
    SEED,
)
def build_catalog_tables(job: Context, options: Namespace) -> None:
    """Publish attempts, audit, marts and the analyst view from an existing sessions table."""
    database = job.warehouse.database
    policy = job.seeded(TABLE_POLICY)
    refresh.build_catalog_tables(
        job.spark, options.sessions, database, job.rates, job.card, policy=policy
    )
    job.show(names.COST_MART, job.warehouse.table(names.COST_MART).read())


def _show_reports(job: Context, result: file_stages.StageResult) -> None:
    for title, report_df in result.reports.items():
        job.show(title, report_df.orderBy(report_df.columns[0]))
    print(f"the whole reports are in {result.report_folder}")


@command(SOURCE, TARGET)
def flatten(job: Context, options: Namespace) -> None:
    """File stage 1: flatten nested session shards into call files."""
    _show_reports(
        job, file_stages.flatten_shards(job.spark, options.source, options.target)
    )


@command(
    SOURCE,
    TARGET,
    SEED,
    argument("--text-times", "write ISO-8601 text", action="store_true"),
)
def inject(job: Context, options: Namespace) -> None:
    """File stage 2: add synthetic retries to call files."""
    result = file_stages.inject_shards(
        job.spark,
        options.source,
        options.target,
        job.rates,
        policy=job.seeded(FILE_POLICY),
        times_as_text=options.text_times,
    )
    _show_reports(job, result)


@command(SOURCE, TARGET)
def price(job: Context, options: Namespace) -> None:
    """File stage 3: add the cost column to attempt files."""
    result = file_stages.price_shards(
        job.spark, options.source, options.target, job.card
    )
    _show_reports(job, result)


@command(
    SOURCE,
    TARGET,
    SEED,
    argument("--only", "run just this stage", choices=file_stages.STAGE_FOLDERS),
    argument("--resume", "skip the stages that have finished", action="store_true"),
)
def run_file_stages(job: Context, options: Namespace) -> None:
    """Run the file stages, writing to calls/, augmented/ and final/, and validate final costs."""
    pipeline_run = file_stages.run_file_stages(
        job.spark,
        options.source,
        options.target,
        job.rates,
        job.card,
        stages=[options.only] if options.only else list(file_stages.STAGE_FOLDERS),
        policy=job.seeded(FILE_POLICY),
        resume=options.resume,
    )
    for result in pipeline_run.stages.values():
        _show_reports(job, result)
    if pipeline_run.invalid_costs:
        raise Refused(
            f"{pipeline_run.invalid_costs} final costs are negative or missing"
        )


def _get_sessions_table(job: Context, options: Namespace) -> Table:
    """Return the target sessions table, first updating the known harnesses if rates are given."""
    if job.has_rates:
        ingest.store_known_harnesses(job.warehouse, job.rates.harnesses)
    return job.warehouse.table(options.table)


@command(SOURCE, WAREHOUSE, _SESSIONS_TABLE_ARG)
def append_sessions(job: Context, options: Namespace) -> None:
    """Append files that satisfy all constraints and record the rest in TABLE_rejected_files."""
    arrivals_df = read_stage(job.spark, options.source)
    file_results_df = ingest.guarded_append(
        _get_sessions_table(job, options), arrivals_df
    )
    job.show("files", file_results_df.orderBy("accepted", "shard"))


@command(SOURCE, WAREHOUSE, _SESSIONS_TABLE_ARG)
def upsert_sessions(job: Context, options: Namespace) -> None:
    """Upsert the latest valid record per session and quarantine invalid ones in TABLE_kept_out."""
    arrivals_df = read_stage(job.spark, options.source)
    job.show(
        "kept out",
        increments.upsert_sessions(_get_sessions_table(job, options), arrivals_df),
    )


@command(SOURCE, WAREHOUSE, _START_FROM_ARG, SEED)
def apply_delivery(job: Context, options: Namespace) -> None:
    """Incrementally update the attempts and marts with new, resent and regraded sessions."""
    incremental_warehouse = IncrementalWarehouse(
        job.warehouse, job.rates, job.card, job.seeded(TABLE_POLICY)
    )
    if options.start_from:
        incremental_warehouse.start(read_stage(job.spark, options.start_from))
    job.show(
        "kept out", incremental_warehouse.apply(read_stage(job.spark, options.source))
    )
    job.show(names.COST_MART, job.warehouse.table(names.COST_MART).read())


@command(SOURCE, WAREHOUSE, _START_FROM_ARG)
def merge_calls(job: Context, options: Namespace) -> None:
    """Insert incoming calls that are not already in the calls table."""
    table = job.warehouse.table(names.CALLS)
    if options.start_from:
        increments.initialize_calls_table(
            table, read_stage(job.spark, options.start_from, LIGHT_FIELDS)
        )
    increments.merge_new_calls(
        table, read_stage(job.spark, options.source, LIGHT_FIELDS)
    )
    print(f"{table.name}: {table.read().count()} rows")


@command(SOURCE, WAREHOUSE, _START_FROM_ARG)
def fold_daily_costs(job: Context, options: Namespace) -> None:
    """Aggregate incoming sessions into the daily cost table, skipping those already counted."""
    daily_costs = increments.DailyCosts(job.warehouse, job.card)
    fields = increments.DAILY_FIELDS
    if options.start_from:
        daily_costs.start(read_stage(job.spark, options.start_from, fields))
    daily_costs.fold_in(read_stage(job.spark, options.source, fields))
    job.show(names.DAILY_COSTS, daily_costs.read().orderBy("model", "call_date"))


@command(SOURCE, WAREHOUSE)
def quarantine_calls(job: Context, options: Namespace) -> None:
    """Price valid incoming calls and quarantine invalid ones with a reject reason."""
    arrivals_df = read_stage(job.spark, options.source, LIGHT_FIELDS)
    attempts.quarantine_bad_calls(job.warehouse, arrivals_df, job.rates, job.card)
    rejected_df = job.warehouse.table(names.QUARANTINE).read()
    job.show("rejected calls", rejected_df.groupBy("reject_reason").count())


COMMANDS = (
    refresh_warehouse,
    ingest_sessions,
    build_attempts,
    build_marts,
    publish_view,
    build_catalog_tables,
    run_file_stages,
    flatten,
    inject,
    price,
    append_sessions,
    upsert_sessions,
    apply_delivery,
    merge_calls,
    fold_daily_costs,
    quarantine_calls,
)
