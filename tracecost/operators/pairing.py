"""Join synthetic retries to the real calls that they precede."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracecost.functions.outcomes import REAL, SYNTHETIC
from tracecost.operators.lookups import skew_join
from tracecost.operators.repeats import deduplicate
from tracecost.operators.slices import Slices
from tracecost.operators.spans import with_timestamps


def join_retries_to_calls(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct retry, with the given columns and details of its real call.

    ``has_real_call`` is true if a real row has the same ``call_id``, and ``real_start`` is the
    earliest parseable start time among those rows. Both sides are reduced to one row per ID before
    the join, so duplicates cannot cause fan-out.
    """
    attempts = with_timestamps(attempts)
    retries = attempts.filter(SYNTHETIC)
    real_calls = (
        attempts.filter(REAL)
        .groupBy("call_id")
        .agg(expr("min(start_time) AS real_start"), expr("true AS has_real_call"))
    )
    slices = Slices.plan(retries, ["call_id"], ["attempt_id"])
    joined_df = skew_join(
        deduplicate(retries, "attempt_id", "call_id", *columns),
        real_calls,
        slices,
        "left",
    )
    return joined_df.fillna({"has_real_call": False})
