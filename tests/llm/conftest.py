from pathlib import Path

import pytest

from tests.llm.support import read_stored_column


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return read_stored_column(sample_dir, "documents", "text")
