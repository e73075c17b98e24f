"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the directory containing tokenizer files."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMA


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for document DataFrames with extra columns that collide with the operators' internal names."""

    def build_documents(rows, schema=SCHEMA):
        return (
            table(rows, schema)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
            .repartition(2)
        )

    return build_documents
