import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def odd_documents(spark):
    return samples.documents(spark, samples.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return samples.documents(spark, [])
