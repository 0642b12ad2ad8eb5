"""What the queries share: scratch warehouses, refusals, and their definitions in plain SQL."""

from __future__ import annotations

import atexit
import contextlib
import functools
import logging
from collections.abc import Callable
from importlib.resources import files

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracecost.errors import Refused
from tracecost.functions.spans import message_chars, span_count
from tracecost.sources.files import read_table
from tracecost.sources.frames import create_empty_df
from tracecost.sources.storage import create_scratch_folder, generate_unique_name
from tracecost.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """A new database in scratch space, which is dropped when the application ends."""
    database = f"tracecost_scratch_{generate_unique_name()}"
    atexit.register(_drop_database, spark, database)
    return Warehouse(spark, database, create_scratch_folder(spark, "warehouse"))


def _drop_database(spark: SparkSession, database: str) -> None:
    # Only a metastore would remember it. A session that was stopped can no longer be asked.
    with contextlib.suppress(Py4JError, PySparkException, OSError):
        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def with_session_sizes(table: Table) -> DataFrame:
    """A stored sessions table with each session's ``span_count`` and ``message_chars``."""
    fields = ("call_id", "input_message_length", "output_message_length")
    sizes = {"span_count": span_count(), "message_chars": message_chars()}
    return read_table(table, fields).withColumns(sizes)


def quality_gated(columns: str) -> Callable[[Query], Query]:
    """Make a query return these columns, and no rows with a logged error if a gate refuses it."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            schema = StructType.fromDDL(columns)
            try:
                return query(spark, data_dir).selectExpr(*schema.names)
            except Refused as refusal:
                log.error("%s was refused: %s", query.__name__, refusal)
                return create_empty_df(spark, schema)

        return run

    return decorate


def sql_definition(name: str) -> str:
    """The query of that name in DuckDB SQL, over views named after a data folder's tables.

    The definitions are written for clarity, share no code with the Spark jobs, and test them.
    """
    return with_shared_steps(_sql_file(name))


def with_shared_steps(select: str) -> str:
    """One DuckDB statement in which ``select`` can use the steps of ``sql/shared_steps.sql``."""
    return f"{_sql_file('shared_steps')}SELECT * FROM (\n{select})"


def _sql_file(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
