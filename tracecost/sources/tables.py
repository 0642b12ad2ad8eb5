"""Parquet catalog tables that use write-audit-publish so failed or rejected jobs cannot corrupt them.

Overwriting a Parquet table deletes the old data before the new data exists. To avoid this, data is
written to a new directory and validated, and only then is the table or partition location updated
in the catalog. The tables are standard external tables that any SQL query can read by name, and
data files are never deleted. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tracecost.errors import Refused
from tracecost.operators.lookups import prepare_filter_keys
from tracecost.quality.rules import require_rules, sql_text
from tracecost.sources.frames import create_empty_df
from tracecost.sources.schemas import merge_schemas
from tracecost.sources.storage import HadoopPath, generate_unique_name

# Identifies the batch that wrote a row, so that replayed batches can be detected.
BATCH_ID_COL = "batch_id"

_METADATA_PROPERTY = "tracecost.notes"


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but is not yet visible to readers of the table."""

    folder: str
    rows: DataFrame


class Table:
    """The catalog table ``database.name``. Writes through this class must satisfy its constraints."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def beside(self, suffix: str) -> Table:
        """Return the companion table named ``<name>_<suffix>``."""
        return Table(self.spark, f"{self.name}_{suffix}")

    @property
    def base(self) -> Table:
        """The underlying table if `show_only` has turned this one into a view, otherwise ``self``."""
        base_table = self.beside("all_versions")
        return base_table if base_table.exists() else self

    @property
    def notes(self) -> dict[str, Any]:
        """Job metadata stored in the table properties, such as constraints."""
        encoded_metadata = (
            self.base._describe().get("table_properties", {}).get(_METADATA_PROPERTY)
        )
        return json.loads(bytes.fromhex(encoded_metadata)) if encoded_metadata else {}

    @property
    def constraints(self) -> dict[str, str]:
        return self.notes.get("constraints", {})

    @property
    def folder(self) -> str | None:
        """The data location of an unpartitioned Parquet table, otherwise None."""
        table_info = self._describe()
        is_parquet = table_info.get("provider", "").lower() == "parquet"
        return (
            table_info["location"]
            if is_parquet and "partition_columns" not in table_info
            else None
        )

    def partitions(self) -> set[str]:
        if not self.exists():
            return set()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.base.name}").collect()
        return {spec.partition("=")[2] for (spec,) in partition_rows}

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to a single batch."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table {self.name}")
        df = self.spark.table(self.name)
        return (
            df if batch_id is None else df.filter(col(BATCH_ID_COL) == batch_id)
        ).drop(BATCH_ID_COL)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read with ``schema``, filling missing columns with null. Empty if the table does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.table(self.name).to(schema.toNullable())

    def rows_with(self, keys_df: DataFrame, schema: StructType) -> DataFrame:
        """Return the rows from `read_or_empty` whose key appears in ``keys_df``."""
        df = self.read_or_empty(schema)
        return (
            df.join(prepare_filter_keys(keys_df), keys_df.columns, "semi")
            if self.exists()
            else df
        )

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write rows to a staging directory so they can be validated or reused before publishing."""
        staging_dir = self._new_folder()
        rows.write.parquet(staging_dir)
        return StagedWrite(
            staging_dir, self.spark.read.schema(rows.schema).parquet(staging_dir)
        )

    def replace(
        self,
        rows: DataFrame | StagedWrite,
        *,
        obeying: Mapping[str, str] | None = None,
        batch_id: str | None = None,
        **metadata: Any,
    ) -> None:
        """Replace the data, schema and metadata. With ``batch_id``, the rows become the first batch.

        Existing constraints are preserved. ``obeying`` adds constraints the caller has already validated.
        """
        existing_constraints, obeying = self.constraints, obeying or {}
        staged = self._checked(
            rows,
            {
                name: existing_constraints[name]
                for name in existing_constraints
                if name not in obeying
            },
        )
        if existing_constraints or obeying:
            metadata["constraints"] = {**existing_constraints, **obeying}
        schema = staged.rows.schema
        if batch_id is not None:
            self._register(
                self._new_folder(),
                schema,
                metadata,
                BATCH_ID_COL,
                {batch_id: staged.folder},
            )
        elif (
            self.folder
            and self.notes == metadata
            and self.spark.table(self.name).schema == schema
        ):
            self._require_external()
            self._publish(
                f"ALTER TABLE {self.name} SET LOCATION {sql_text(staged.folder)}"
            )
        else:
            self._register(staged.folder, schema, metadata)

    def append(self, rows: DataFrame) -> None:
        """Append rows with schema evolution. New columns are null for existing rows."""
        base_table = self.base
        if not base_table.exists():
            return self.replace(rows)
        if constraints := base_table.constraints:
            require_rules(rows, constraints, self.name)
        base_table._insert(rows.to(base_table._widened(rows.schema)))

    def append_batch(self, rows: DataFrame | StagedWrite, batch_id: str) -> None:
        """Append like `append`, but as a single partition. An existing ``batch_id`` is skipped."""
        base_table = self.base
        if not base_table.exists():
            return self.replace(rows, batch_id=batch_id)
        if batch_id not in base_table.partitions():
            staged = base_table._checked(rows, base_table.constraints)
            base_table._widened(staged.rows.schema)
            base_table._publish(
                _build_add_partitions_sql(
                    base_table.name, BATCH_ID_COL, {batch_id: staged.folder}
                )
            )

    def replace_days(
        self, rows: DataFrame, date_col: str, dates: Iterable[date]
    ) -> None:
        """Overwrite the given ``date_col`` partitions with ``rows``, one partition at a time."""
        staging_dir, dates = self._new_folder(), sorted(
            day.isoformat() for day in dates
        )
        rows.hint("rebalance", date_col).write.partitionBy(date_col).parquet(
            staging_dir
        )
        if constraints := self.constraints:
            require_rules(
                self.spark.read.schema(rows.schema).parquet(staging_dir),
                constraints,
                self.name,
            )
        staged_entries = set(HadoopPath(self.spark, staging_dir).children())
        partition_paths = {
            day: f"{staging_dir}/{date_col}={day}"
            for day in dates
            if f"{date_col}={day}" in staged_entries
        }
        if not self.exists():
            return self._register(
                staging_dir, rows.schema, {}, date_col, partition_paths
            )
        for day in sorted(self.partitions().intersection(dates)):
            partition_spec = f"PARTITION ({date_col} = '{day}')"
            if day in partition_paths:
                alter_clause = f"{partition_spec} SET LOCATION {sql_text(partition_paths.pop(day))}"
            else:
                alter_clause = f"DROP {partition_spec}"
            self._publish(f"ALTER TABLE {self.name} {alter_clause}")
        if partition_paths:
            self._publish(
                _build_add_partitions_sql(self.name, date_col, partition_paths)
            )

    def show_only(self, query_template: str) -> None:
        """Expose this table as a view over ``{rows}``, the `base` table that receives writes."""
        base_table = self.beside("all_versions")
        if not base_table.exists():
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {base_table.name}")
        view_clause = f"VIEW {self.name} WITH SCHEMA EVOLUTION"
        self.spark.sql(
            f"CREATE OR REPLACE {view_clause} AS {query_template.format(rows=base_table.name)}"
        )

    def note(self, **metadata: Any) -> None:
        properties_clause = _build_tblproperties_clause({**self.notes, **metadata})
        self.spark.sql(f"ALTER TABLE {self.base.name} SET {properties_clause}")

    def keep_constraints(self, constraints: Mapping[str, str]) -> None:
        """Add constraints to enforce on future writes. Existing rows are not validated."""
        self.note(constraints={**self.constraints, **constraints})

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        base_table = self.base
        base_table._require_external()
        if base_table is not self:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {base_table.name}")

    def _describe(self, partition_spec: str = "") -> dict[str, Any]:
        if not self.exists():
            return {}
        description_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {partition_spec} AS JSON"
        )
        return json.loads(description_df.collect()[0][0])

    def _require_external(self) -> None:
        if self._describe().get("type", "EXTERNAL") != "EXTERNAL":
            raise Refused(
                f"{self.name} is a managed table or a view, which jobs never replace"
            )

    def _new_folder(self) -> str:
        database, _, name = self.name.rpartition(".")
        return f"{get_database_location(self.spark, database)}/{name}/{generate_unique_name()}"

    def _checked(
        self, rows: DataFrame | StagedWrite, constraints: Mapping[str, str]
    ) -> StagedWrite:
        # Validating staged files scans only a few columns; validating first would compute the data twice.
        staged = rows if isinstance(rows, StagedWrite) else self.stage(rows)
        if constraints:
            require_rules(staged.rows, constraints, self.name)
        return staged

    def _widened(self, incoming_schema: StructType) -> StructType:
        """Add any missing columns and nested fields to the table, and return the merged schema."""
        existing_schema = self.read().schema
        merged_schema = merge_schemas(existing_schema, incoming_schema)
        if merged_schema.simpleString() == existing_schema.simpleString():
            return merged_schema
        if self.folder:
            self._register(self.folder, merged_schema, self.notes)
        elif self._describe().get("partition_columns") == [BATCH_ID_COL]:
            partition_paths = {
                batch_id: self._describe(f"PARTITION ({BATCH_ID_COL} = '{batch_id}')")[
                    "location"
                ]
                for batch_id in self.partitions()
            }
            self._register(
                self._new_folder(),
                merged_schema,
                self.notes,
                BATCH_ID_COL,
                partition_paths,
            )
        else:
            raise Refused(
                f"add the new columns to {self.name} first: {incoming_schema.simpleString()}"
            )
        return merged_schema

    def _register(
        self,
        location: str,
        schema: StructType,
        metadata: Mapping[str, Any],
        partition_col: str | None = None,
        partition_paths: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table under a temporary name, then swap it in for the existing one."""
        self.base._require_external()
        temp_name = f"{self.name}_{generate_unique_name()}"
        columns_ddl = schema.toNullable().toDDL() + (
            f", {BATCH_ID_COL} STRING" * (partition_col == BATCH_ID_COL)
        )
        partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
        table_clauses = f"USING PARQUET {partition_clause} LOCATION {sql_text(location)} {_build_tblproperties_clause(metadata)}"
        self._publish(f"CREATE TABLE {temp_name} ({columns_ddl}) {table_clauses}")
        if partition_paths:
            self.spark.sql(
                _build_add_partitions_sql(temp_name, partition_col, partition_paths)
            )
        if self.base.exists():
            self.drop()
        self._publish(f"ALTER TABLE {temp_name} RENAME TO {self.name}")

    def _insert(self, rows: DataFrame) -> None:
        rows.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _publish(self, statement: str) -> None:
        self.spark.sql(statement)
        if self.exists():
            self.spark.catalog.refreshTable(self.name)


def get_database_location(spark: SparkSession, database: str) -> str:
    return unquote(spark.catalog.getDatabase(database).locationUri)


def _build_tblproperties_clause(metadata: Mapping[str, Any]) -> str:
    # Hex-encode the value because Spark redacts properties containing words such as "token" on read.
    return f"TBLPROPERTIES ('{_METADATA_PROPERTY}' = '{json.dumps(metadata).encode().hex()}')"


def _build_add_partitions_sql(
    name: str, partition_col: str, partition_paths: Mapping[str, str]
) -> str:
    clauses = (
        f"PARTITION ({partition_col} = '{value}') LOCATION {sql_text(path)}"
        for value, path in partition_paths.items()
    )
    return f"ALTER TABLE {name} ADD {' '.join(clauses)}"


class Warehouse:
    """A catalog database, created if missing at ``location`` or Spark's default location."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark, self.database = spark, database
        location_clause = (
            f"LOCATION {sql_text(HadoopPath(spark, location).uri())}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")

    def table(self, name: str) -> Table:
        """Return the named table, resolving unqualified names against this database."""
        return Table(self.spark, name if "." in name else f"{self.database}.{name}")
