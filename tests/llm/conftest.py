"""Edge-case DataFrame fixtures shared by all operator tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, add_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls, empty and very long texts, duplicate rows and IDs, and name conflicts."""
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    """An empty documents DataFrame."""
    return documents(spark, [])
