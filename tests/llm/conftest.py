"""Sample corpus fixture shared by the query tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_root):
    return str(sample_root / "sf0.01")
