import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from subtally.days import RUN_DAY_VARIABLE
from subtally.operators.skew import HotKeys
from subtally.session import build_session
from subtally.sources import Snapshot
from tests.awkward import generate_edge_case_rows
from tests.support import RUN_DAY, write_tables


@pytest.fixture(scope="session", autouse=True)
def pinned_run_day() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DAY_VARIABLE, RUN_DAY.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "3g",
        "spark.log.level": "OFF",
    }
    session = build_session("local[4]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Disable automatic broadcast joins so that jobs use their large-table code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small() -> str:
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes tables to a new source folder. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("source"), rows_by_table
    )


@pytest.fixture(scope="session")
def awkward(tables) -> str:
    return tables(**generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty(tables) -> str:
    return tables()


@pytest.fixture
def root(tmp_path) -> str:
    """Return the root path for a new warehouse."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def keys_sampled(monkeypatch) -> list[str]:
    """Record the key columns passed to ``HotKeys.find``. Each call scans its table."""
    sampled_columns, original_find = [], HotKeys.find

    def find_spy(df, *key_columns, **options):
        sampled_columns.extend(key_columns)
        return original_find(df, *key_columns, **options)

    monkeypatch.setattr(HotKeys, "find", find_spy)
    return sampled_columns


@pytest.fixture
def folders_read(monkeypatch) -> set[str]:
    """Record the warehouse folders that are opened for reading."""
    opened_folders = set()
    original_read = Snapshot._read

    def read_spy(snapshot: Snapshot, name: str, folders: list[str]):
        opened_folders.update(folders)
        return original_read(snapshot, name, folders)

    monkeypatch.setattr(Snapshot, "_read", read_spy)
    return opened_folders
