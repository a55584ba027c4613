"""Sample corpus fixture for tests that validate a query against full tables."""

import pytest


@pytest.fixture(scope="session")
def corpus(data_folder):
    return data_folder("sf0.01")
