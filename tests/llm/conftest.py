"""Fixtures for the stored corpus and small DataFrames of edge-case documents."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.helpers import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus_duck(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def stored_documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
