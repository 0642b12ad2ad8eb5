"""Commands that run queries and manage warehouse tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from tracecost.cli.context import WAREHOUSE, Context, argument, command
from tracecost.errors import Refused
from tracecost.estimates import forecast, intervals
from tracecost.operators import marts
from tracecost.plans.ingest import register_constraints
from tracecost.queries.catalog import QUERIES
from tracecost.reports import spend, tasks, timelines, trends
from tracecost.sources.files import read_stage

_TABLE_ARGS = (WAREHOUSE, argument("table", "name of the table"))
_OUTPUT_ARG = argument("--output", "new folder to write the whole result to as Parquet")

# Reports whose only required input is priced attempts.
ATTEMPT_REPORTS = {
    report_fn.__name__: report_fn
    for report_fn in (
        marts.cost_per_success,
        marts.cost_anomalies,
        marts.session_alignment,
        spend.cost_summary,
        spend.models_by_cost,
        spend.top_cost_groups,
        spend.spend_by_outcome,
        spend.provider_spend_statement,
        spend.retry_overhead_by_error,
        tasks.cost_per_solved_task,
        tasks.cost_success_frontier,
        tasks.costliest_tasks,
        tasks.run_cost_summary,
        tasks.spend_concentration,
        timelines.attempt_timeline,
        timelines.run_spend_curve,
        trends.anomaly_drivers,
        trends.calendar_cost_anomalies,
        trends.mismatch_rate_trend,
        forecast.daily_spend_forecast,
        intervals.cost_per_success_intervals,
    )
}


def _write_or_show(job: Context, options: Namespace, result_df: DataFrame) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        job.show(options.name, result_df)


@command()
def list_queries(job: Context, options: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{query_fn.__doc__}")


@command(
    argument("name", "one of list-queries", choices=QUERIES, metavar="name"),
    argument("data_dir", "folder of trace and settings tables"),
    _OUTPUT_ARG,
)
def query(job: Context, options: Namespace) -> None:
    """Run a query on a data folder."""
    _write_or_show(job, options, QUERIES[options.name](job.spark, options.data_dir))


@command(
    argument("name", "one of: %(choices)s", choices=ATTEMPT_REPORTS, metavar="name"),
    argument("attempts", "table:DATABASE.NAME, or the output of the price stage"),
    _OUTPUT_ARG,
)
def report(job: Context, options: Namespace) -> None:
    """Run a report on priced attempts."""
    attempts_df = read_stage(job.spark, options.attempts)
    _write_or_show(job, options, ATTEMPT_REPORTS[options.name](attempts_df))


@command(*_TABLE_ARGS)
def show(job: Context, options: Namespace) -> None:
    """Print a table's constraints and first rows."""
    table = job.warehouse.table(options.table)
    for name, condition in table.constraints.items():
        print(f"{name}: {condition}")
    job.show(table.name, table.read())


@command(
    *_TABLE_ARGS,
    argument("name", "name of the rule"),
    argument("rule", "SQL condition on a row"),
)
def add_constraint(job: Context, options: Namespace) -> None:
    """Add a check constraint enforced on future writes, failing if existing rows violate it."""
    table = job.warehouse.table(options.table)
    result = register_constraints(table, {options.name: options.rule})[options.name]
    if result.outcome == "refused":
        raise Refused(f"{result.violating_rows} stored rows break {options.name}")
    print(f"{options.name}: {result.outcome}")


COMMANDS = (list_queries, query, report, show, add_constraint)
