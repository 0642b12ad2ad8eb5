"""Queries for spend breakdowns and cost attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracecost.operators.pricing import price, price_as_of
from tracecost.reports import caching, prices, responses, spend, tasks
from tracecost.sources.folder import TraceFolder


def cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend and the share wasted on synthetic retries."""
    return spend.cost_summary(TraceFolder(spark, data_dir).priced_attempts())


def models_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by spend."""
    return spend.models_by_cost(TraceFolder(spark, data_dir).priced_attempts())


def top_cost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 model and harness pairs by cost."""
    return spend.top_cost_groups(TraceFolder(spark, data_dir).priced_attempts())


def spend_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down spend into retries, failed calls, and successful calls by task outcome."""
    return spend.spend_by_outcome(TraceFolder(spark, data_dir).priced_attempts())


def provider_spend_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by provider and model, with subtotals."""
    return spend.provider_spend_statement(
        TraceFolder(spark, data_dir).priced_attempts()
    )


def prompt_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cost, failures and characters per token by prompt size and tool use."""
    return spend.prompt_size_profile(TraceFolder(spark, data_dir).priced_calls())


def repeated_attempts_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate counts and spend."""
    return spend.repeated_attempts_overcount(
        TraceFolder(spark, data_dir).priced_attempts()
    )


def retry_overhead_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cost and time overhead of retries by model and error type."""
    data = TraceFolder(spark, data_dir)
    return spend.retry_overhead_by_error(
        price(data.attempts(), data.card, keep_unpriced=True)
    )


def cost_per_solved_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per solved task by model and harness."""
    return tasks.cost_per_solved_task(TraceFolder(spark, data_dir).priced_attempts())


def cost_success_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each benchmark's Pareto frontier of model and harness pairs on cost and solve rate."""
    return tasks.cost_success_frontier(TraceFolder(spark, data_dir).priced_attempts())


def costliest_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive tasks for each model and harness."""
    return tasks.costliest_tasks(TraceFolder(spark, data_dir).priced_attempts())


def run_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's tasks, solved tasks, spend, wasted spend and time range."""
    return tasks.run_cost_summary(TraceFolder(spark, data_dir).priced_attempts())


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of spend in the top percentiles of tasks by cost."""
    return tasks.spend_concentration(TraceFolder(spark, data_dir).priced_attempts())


def rate_card_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in spend from repricing all history at the latest price revisions."""
    data = TraceFolder(spark, data_dir)
    return prices.rate_card_impact(data.attempts(), data.card, data.price_changes)


def price_attempts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each attempt using the prices in effect at its start time."""
    data = TraceFolder(spark, data_dir)
    priced_df = price_as_of(data.attempts(), data.card, data.price_changes)
    return priced_df.select("attempt_id", "model", "change_id", "execution_cost_usd")


def long_context_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much flat pricing understates spend on long-context prompts."""
    data = TraceFolder(spark, data_dir)
    return prices.long_context_pricing(data.attempts(), data.card)


def provider_billing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend whose billing provider differs from the provider in the rate card."""
    data = TraceFolder(spark, data_dir)
    return prices.provider_billing_check(data.priced_attempts(), data.card)


def reported_vs_computed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each session's self-reported cost and tokens with the totals of its calls."""
    data = TraceFolder(spark, data_dir)
    return prices.reported_vs_computed_cost(
        data.sessions(*prices.USAGE_FIELDS), data.card
    )


def implied_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer token prices from self-reported session costs."""
    data = TraceFolder(spark, data_dir)
    return prices.implied_token_prices(data.sessions(*prices.USAGE_FIELDS), data.card)


def finish_reason_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by response finish reason."""
    data = TraceFolder(spark, data_dir)
    calls_df = data.session_calls(*responses.FINISH_FIELDS)
    return responses.finish_reason_spend(price(calls_df, data.card))


def tool_call_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each call's cost to the tools invoked in its response."""
    data = TraceFolder(spark, data_dir)
    return responses.tool_call_spend(
        price(data.session_calls(*responses.TOOL_FIELDS), data.card)
    )


def span_subtree_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cost of each call and all its descendants in the span tree."""
    data = TraceFolder(spark, data_dir)
    return responses.span_subtree_costs(
        data.sessions(*responses.SUBTREE_FIELDS), data.card
    )


def cacheable_prompt_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute input spend on context that the same task sent in the previous five minutes."""
    data = TraceFolder(spark, data_dir)
    return caching.cacheable_prompt_spend(data.calls(), data.card)
