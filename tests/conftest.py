import os
from pathlib import Path

import pytest

from tests import made_up
from tracecost.operators.slices import MIN_SLICE_ROWS_SETTING
from tracecost.session import build_session
from tracecost.sources.settings_files import failure_rates, rate_card
from tracecost.sources.storage import CHECKPOINT_DIR_KEY, generate_unique_name
from tracecost.sources.tables import Table, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return made_up.generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return made_up.write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def reordered_dir(tmp_path_factory, awkward_rows) -> str:
    tables = {name: rows[::-1] for name, rows in awkward_rows.items()}
    return made_up.write_data_dir(tmp_path_factory.mktemp("reordered"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling plans."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, f"test_{generate_unique_name()}", str(tmp_path / "ware house")
    )


@pytest.fixture
def writes_to(tmp_path):
    """Return a function that counts a `warehouse` table's data directories, published or not."""
    return lambda name: len(list((tmp_path / "ware house" / name).glob("*")))


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that simulates a crash by failing a publish to the named table.

    The failure is injected after ``after`` successful publishes, by default on the next one.
    """
    failure_schedule = []

    def inject_failure(publish):
        def publish_or_fail(table, change):
            name = table.name.rpartition(".")[2].removesuffix("_all_versions")
            if (
                failure_schedule
                and failure_schedule[0][0] == name
                and failure_schedule.pop(0)[1]
            ):
                raise OSError(f"stopped before publishing {name}")
            publish(table, change)

        return publish_or_fail

    monkeypatch.setattr(Table, "_publish", inject_failure(Table._publish))
    monkeypatch.setattr(Table, "_insert", inject_failure(Table._insert))
    return lambda name, after=0: failure_schedule.extend(
        [(name, False)] * after + [(name, True)]
    )


@pytest.fixture(scope="session")
def rates(spark):
    return failure_rates(spark, made_up.HARNESS_RATES, made_up.MODEL_RATES)


@pytest.fixture(scope="session")
def card(spark):
    return rate_card(spark, made_up.RATE_CARD)
