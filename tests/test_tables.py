"""Test table writes, including atomicity, schema evolution and constraints."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import collect_sorted_rows
from tracecost.errors import Refused
from tracecost.plans.ingest import register_constraints
from tracecost.sources import storage
from tracecost.sources.days import merge_daily_subtotals, replace_rows_by_key
from tracecost.sources.tables import Table


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


@pytest.fixture
def things(spark):
    def make_df(first_id, last_id, label, num_partitions=1):
        return spark.range(first_id, last_id + 1, 1, num_partitions).selectExpr(
            "id", f"'{label}' AS label"
        )

    return make_df


def test_replace_overwrites_rows_and_schema_without_affecting_earlier_reads(
    table, things
):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(things(1, 2, "old"))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id * 10 AS tens"))
    assert collect_sorted_rows(table.read()) == [(10,), (20,)]
    assert collect_sorted_rows(snapshot_df) == [(1, "old"), (2, "old")]


def test_failed_write_preserves_existing_rows(table, things):
    table.replace(things(1, 1, "old"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            things(1, 100, "new", 4).selectExpr("IF(id = 99, raise_error('x'), id) id")
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]


def test_append_allows_new_columns_but_rejects_type_changes(table, things):
    table.append(things(1, 1, "a").drop("label"))
    table.append(things(2, 2, "b"))
    with pytest.raises(Refused, match="id changed from bigint to string"):
        table.append(things(3, 3, "c").selectExpr("label AS id"))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "b")]


def test_append_batch_is_idempotent_and_allows_new_columns(spark, table, things):
    for _ in range(2):
        table.append_batch(things(1, 1, "a").drop("label"), "first")
        table.append_batch(things(2, 2, "b"), "second")
    assert collect_sorted_rows(spark.table(table.name)) == [
        (1, None, "first"),
        (2, "b", "second"),
    ]
    assert collect_sorted_rows(table.read("second")) == [(2, "b")]


def make_dated_df(spark, *rows):
    return spark.createDataFrame(
        [(key, amount, date(2026, 3, day)) for key, amount, day in rows],
        "key string, n long, day date",
    )


def test_late_data_rewrites_one_partition_and_keys_can_be_moved_or_deleted(
    spark, table
):
    initial_df = make_dated_df(
        spark, ("a", 1, 1), ("b", 2, 2), ("c", 3, 3), ("d", 4, 4), ("e", 5, 4)
    )
    replace_rows_by_key(table, initial_df.select("key"), initial_df, "day")
    initial_files = set(table.read().inputFiles())
    merge_daily_subtotals(
        table, make_dated_df(spark, ("a", 10, 1)), "day", ["key"], "late"
    )
    assert len(initial_files - set(table.read().inputFiles())) == 1

    keys_df = initial_df.filter("key IN ('b', 'c', 'd')").select("key")
    replace_rows_by_key(
        table, keys_df, make_dated_df(spark, ("b", 2, 2), ("c", 30, 9)), "day"
    )
    expected = [("a", 11, 1), ("b", 2, 2), ("c", 30, 9), ("e", 5, 4)]
    assert collect_sorted_rows(table.read(), "key", "n", "day(day)") == expected
    assert len(initial_files & set(table.read().inputFiles())) == 1


def test_interrupted_batch_is_merged_exactly_once_per_partition(
    spark, table, stop_before_publishing
):
    subtotals_df = make_dated_df(spark, ("a", 1, 1), ("a", 1, 2))
    merge_daily_subtotals(table, subtotals_df, "day", ["key"], "first")
    stop_before_publishing("things", after=1)
    with pytest.raises(OSError, match="stopped"):
        merge_daily_subtotals(table, subtotals_df, "day", ["key"], "second")
    assert collect_sorted_rows(table.read(), "n") == [(1,), (2,)]
    merge_daily_subtotals(table, subtotals_df, "day", ["key"], "second")
    assert collect_sorted_rows(table.read(), "n") == [(2,), (2,)]


def test_constraints_are_added_once_survive_replace_and_are_enforced_on_write(
    table, things
):
    table.replace(things(1, 3, "a"))

    def register_and_get_outcomes(constraints):
        return {
            name: result.outcome
            for name, result in register_constraints(table, constraints).items()
        }

    constraints = {"id_positive": "id > 0", "id_small": "id < 3"}
    assert register_and_get_outcomes(constraints) == {
        "id_positive": "added",
        "id_small": "refused",
    }
    assert register_and_get_outcomes(constraints) == {
        "id_positive": "skipped",
        "id_small": "refused",
    }
    assert register_and_get_outcomes({"id": "label != 'token'"}) == {"id": "added"}

    table.replace(things(5, 5, "b"))
    for write in (table.replace, table.append):
        with pytest.raises(Refused, match="1 rows break id_positive"):
            write(things(0, 5, "c"))
    assert collect_sorted_rows(table.read()) == [(5, "b")]


def test_writes_are_visible_to_spark_sql_and_never_delete_files(
    spark, table, things, tmp_path
):
    table.replace(things(1, 1, "a"))
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table.name}")) == [(1, "a")]
    Table(spark, table.name).append(things(2, 2, "b"))
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table.name}")) == [
        (1, "a"),
        (2, "b"),
    ]
    earlier_files = set(tmp_path.rglob("*.parquet"))
    table.replace(things(3, 3, "c").drop("label"))
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table.name}")) == [(3,)]
    table.drop()
    assert not table.exists() and earlier_files < set(tmp_path.rglob("*.parquet"))


def test_replace_does_not_overwrite_managed_table(table, things):
    things(9, 9, "theirs").write.saveAsTable(table.name)
    with pytest.raises(Refused, match="managed table"):
        table.replace(things(1, 1, "a"))
    assert collect_sorted_rows(table.read()) == [(9, "theirs")]


def test_scratch_folders_are_created_under_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir, second_dir = (
        storage.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(
        storage.HadoopPath(spark, checkpoint_dir).uri()
    )
