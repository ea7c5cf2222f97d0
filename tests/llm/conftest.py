import pytest
from pyspark.sql.functions import lit

from bankweave.llm.queries import read_corpus_table
from bankweave.workspace import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, empty and very long texts, duplicate ids and rows, and conflicting column names."""
    return materialize(
        documents(spark, EDGE_CASE_ROWS).select(
            "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS)
        )
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(documents(spark, []))


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir).collect()
