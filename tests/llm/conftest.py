"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for document DataFrames, with extra columns to expose name collisions."""

    def build_documents(rows, schema=corpora.DOCS_SCHEMA):
        extra_columns = (
            F.lit(name).alias(name) for name in corpora.CONFLICTING_COLUMN_NAMES
        )
        return frame(list(rows), schema).select("*", *extra_columns)

    return build_documents
