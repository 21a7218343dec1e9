import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_parquet_file, write_archive
from tillstream.schemas import ARCHIVE_SCHEMAS
from tillstream.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local session whose time zone enters DST within the data's date range, to expose time zone dependence."""
    session = build_session(
        "tillstream tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_archive() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    """Archive of empty tables, each stored as a directory of two Parquet files."""
    archive_dir = tmp_path_factory.mktemp("empty")
    for name, schema in ARCHIVE_SCHEMAS.items():
        (archive_dir / f"{name}.parquet").mkdir()
        for _ in range(2):
            write_parquet_file(str(archive_dir / f"{name}.parquet"), schema, [])
    return str(archive_dir)


@pytest.fixture(params=["odd", "sample"])
def archive(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_archive")


@pytest.fixture
def folders(tmp_path: Path) -> dict[str, str]:
    """An empty source directory, and paths for a job's output and checkpoint."""
    (tmp_path / "source").mkdir()
    return {name: str(tmp_path / name) for name in ("source", "target", "checkpoint")}
