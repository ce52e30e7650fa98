import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to the sample corpus directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
