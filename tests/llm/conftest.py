from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_archive(sample_archive: str) -> str:
    """Path to the sf0.1 archive, for tests that need enough rows to measure accuracy."""
    return str(Path(sample_archive).with_name("sf0.1"))
