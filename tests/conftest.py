import os
from pathlib import Path

import pytest

from shopstrata.runtime import session_builder
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.statements import load_statements
from tests.hostile import generate_adversarial_tables
from tests.support import run_sql, write_extract


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("shopstrata-tests")
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def expected():
    """Return a function that runs a named SQL statement on an extract."""
    statements = load_statements()
    return lambda name, data_dir: run_sql(statements[name], str(data_dir))


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))
