import os
from pathlib import Path

import pyarrow as pa
import pytest

from linepulse.session import start_session
from linepulse.toolkit import small_tables
from tests import awkward
from tests.building import oversized_keys, write_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    session = start_session("linepulse tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def small_blocks(spark):
    with oversized_keys(spark):
        yield


def _has_offsets(array: pa.Array) -> bool:
    if pa.types.is_struct(array.type):
        return all(
            _has_offsets(array.field(index)) for index in range(array.type.num_fields)
        )
    if pa.types.is_list(array.type):
        return array.buffers()[1].size >= 4 * (len(array) + 1) and _has_offsets(
            array.values
        )
    return True


@pytest.fixture
def checked_fetches(monkeypatch):
    """Fail if a collected Arrow list array lacks its offsets. Unchecked, it crashes the process only intermittently."""
    original_pin = small_tables.pin

    def pin_and_validate(df):
        pinned = original_pin(df)
        if not all(
            _has_offsets(chunk)
            for column in pinned.values.columns
            for chunk in column.chunks
        ):
            pytest.fail("a fetched list lacks its offsets", pytrace=False)
        return pinned

    monkeypatch.setattr(small_tables, "pin", pin_and_validate)


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_fleet(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def fleet(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_fleet(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.generate_tables().items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture
def data(tmp_path):
    """Return a fresh directory path for the input tables that a test builds."""
    return str(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
