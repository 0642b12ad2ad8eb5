"""Tests for the Parquet-to-Parquet pipeline stages."""

import random
from collections import ChainMap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import make_call, session, span, text, write_rows
from tracecost.errors import Refused
from tracecost.operators.slices import MIN_SLICE_ROWS_SETTING
from tracecost.operators.spans import with_timestamps
from tracecost.plans import file_stages
from tracecost.sources import schemas
from tracecost.sources.files import read_stage
from tracecost.sources.storage import HadoopPath


@pytest.fixture
def raw(tmp_path) -> str:
    """Write three shard files without a shard column; the last has a session but no calls."""
    for shard, span_count in enumerate((30, 10, 0)):
        spans = [
            span(f"c{shard}-{n}", start_time=text(-60 * n)) for n in range(span_count)
        ]
        path = tmp_path / "raw" / f"{shard:04d}.parquet"
        write_rows(path, [session(f"s{shard}", spans)], schemas.SESSION_RECORD_SCHEMA)
    return str(tmp_path / "raw")


def test_all_stages_partition_by_shard_and_return_reports(
    spark, raw, tmp_path, rates, card
):
    results = file_stages.run_file_stages(spark, raw, str(tmp_path), rates, card).stages
    for folder in file_stages.STAGE_FOLDERS.values():
        partitions = {
            path.parent.name for path in (tmp_path / folder).glob("*/*.parquet")
        }
        assert partitions == {"by_shard=0000", "by_shard=0001"}

    reports = ChainMap(*(result.reports for result in results.values()))
    shard_counts = collect_sorted_rows(reports["sessions and calls by shard"])
    assert shard_counts == [("0000", 1, 30), ("0001", 1, 10), ("0002", 1, 0)]
    grand_total = reports["retries by shard"].filter("shard IS NULL")
    [(real_count, retry_count)] = collect_sorted_rows(
        grand_total, "real_rows", "synthetic_rows"
    )
    assert real_count == 40 and retry_count > 0
    costs = collect_sorted_rows(
        reports["total and synthetic share"], "total_cost_usd", "synthetic_cost_usd"
    )
    assert costs == [
        pytest.approx((real_count * 0.0012 + retry_count * 0.001, retry_count * 0.001))
    ]
    for check in ("retry timing", "cost validity"):
        assert collect_sorted_rows(reports[check], "violating_rows") == [(0,), (0,)]
    assert all(report.count() for report in reports.values())


def test_resume_runs_only_incomplete_or_stale_stages(
    spark, raw, tmp_path, rates, card, monkeypatch
):
    def run_stages(card=card, **options):
        result = file_stages.run_file_stages(
            spark, raw, str(tmp_path), rates, card, **options
        )
        return list(result.stages)

    original_move_to = HadoopPath.move_to

    def fail_on_second_shard(source, destination):
        if destination.uri().endswith("augmented/by_shard=0001"):
            monkeypatch.undo()
            raise OSError("stopped")
        original_move_to(source, destination)

    monkeypatch.setattr(HadoopPath, "move_to", fail_on_second_shard)
    with pytest.raises(OSError, match="stopped"):
        run_stages()
    with pytest.raises(Refused, match="has not finished"):
        run_stages(stages=["price"])
    assert run_stages(resume=True) == ["inject", "price"]
    first_output = read_stage(spark, str(tmp_path / "final")).toArrow()
    assert run_stages(resume=True) == []
    assert run_stages(stages=["inject"]) == ["inject"]
    assert run_stages(resume=True) == ["price"]
    assert_same_rows(read_stage(spark, str(tmp_path / "final")), first_output)

    assert run_stages(resume=True, card=card.filter("model = 'small'")) == ["price"]
    write_rows(
        Path(raw) / "0003.parquet",
        [session("s3", [span("c3")])],
        schemas.SESSION_RECORD_SCHEMA,
    )
    assert run_stages(resume=True) == ["flatten", "inject", "price"]


def test_rerun_overwrites_output_without_duplicates(spark, raw, tmp_path):
    target = str(tmp_path / "calls")
    for _ in range(2):
        file_stages.flatten_shards(spark, raw, target)
    assert spark.read.parquet(target).count() == pq.read_table(target).num_rows == 40
    file_stages.flatten_shards(spark, f"{raw}/0001.parquet", target)
    assert set(pq.read_table(target)["shard"].to_pylist()) == {"0001"}


def test_rejects_target_containing_unrelated_files(spark, raw):
    with pytest.raises(Refused, match="holds files that no stage wrote"):
        file_stages.flatten_shards(spark, raw, raw)
    assert len(list(Path(raw).iterdir())) == 3


def test_pipeline_run_counts_negative_costs(spark, tmp_path, rates, card):
    negative_cost_session = session(
        "s", [span("a", tokens=(-1000, 0)), span("b")], harness="never"
    )
    source = write_rows(
        tmp_path / "raw.parquet", [negative_cost_session], schemas.SESSIONS_SCHEMA
    )
    assert (
        file_stages.run_file_stages(
            spark, source, str(tmp_path), rates, card
        ).invalid_costs
        == 1
    )


@pytest.mark.parametrize("stage", ["inject", "price"])
def test_unknown_model_in_last_shard_fails_stage_before_writing(
    spark, tmp_path, rates, card, stage
):
    for shard, model in enumerate(("small", "large", "mystery")):
        rows = [
            make_call(f"c{shard}-{n}", model=model, shard=str(shard)) for n in range(10)
        ]
        write_rows(tmp_path / "in" / f"{shard}.parquet", rows, schemas.CALLS_SCHEMA)
    run_stage, settings = {
        "inject": (file_stages.inject_shards, rates),
        "price": (file_stages.price_shards, card),
    }[stage]
    with pytest.raises(Refused, match="'mystery'"):
        run_stage(spark, str(tmp_path / "in"), str(tmp_path / "out"), settings)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("slice_rows", [5_000, 50_000])
def test_shard_is_sorted_by_task_and_start_time_across_files(
    spark, tmp_path, rates, slice_rows
):
    spark = spark.newSession()
    spark.conf.set(MIN_SLICE_ROWS_SETTING, slice_rows)
    rows = [
        make_call(
            f"c{n}",
            task_id=f"t{n % 3}",
            start_time=text(n),
            shard="big" if n % 10 else "small",
        )
        for n in random.Random(0).sample(range(30_000), 30_000)
    ]
    source = write_rows(tmp_path / "in.parquet", rows, schemas.CALLS_SCHEMA)
    file_stages.inject_shards(spark, source, str(tmp_path / "out"), rates)
    files = sorted(Path(tmp_path / "out").glob("by_shard=big/*.parquet"))
    tables = (pq.read_table(path, columns=["task_id", "start_time"]) for path in files)
    sort_keys = [tuple(row.values()) for table in tables for row in table.to_pylist()]
    assert (len(files) > 1) == (slice_rows < len(rows))
    assert sort_keys == sorted(sort_keys)


def test_timestamps_round_trip_when_written_as_strings(spark, tmp_path, rates):
    rows = [
        make_call("c1", start_time="2026-03-20T05:30:10+05:30"),
        make_call("c2", end_time="NaT"),
    ]
    source = write_rows(tmp_path / "in.parquet", rows, schemas.CALLS_SCHEMA)
    timestamp_df = file_stages.inject_shards(
        spark, source, str(tmp_path / "a"), rates
    ).rows
    target = str(tmp_path / "b")
    string_result = file_stages.inject_shards(
        spark, source, target, rates, times_as_text=True
    )
    assert ("2026-03-20T00:00:04.275995+00:00",) in collect_sorted_rows(
        string_result.rows, "start_time"
    )
    columns = ("attempt_id", "start_time", "end_time")
    assert collect_sorted_rows(
        with_timestamps(string_result.rows), *columns
    ) == collect_sorted_rows(timestamp_df, *columns)
