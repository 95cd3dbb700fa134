import os
from pathlib import Path

import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import write_shop_exports
from tillhouse import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample exports")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def messy_shop(spark, tmp_path_factory) -> str:
    return write_shop_exports(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return write_shop_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop_of(tmp_path_factory):
    """Return a factory that writes lists of rows to a temporary export directory."""
    return lambda **tables: write_shop_exports(
        tmp_path_factory.mktemp("shop"), **tables
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
