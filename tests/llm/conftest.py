"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.texts import make_edge_case_rows, documents, with_conflicting_columns


@pytest.fixture
def awkward(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")
