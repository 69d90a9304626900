from __future__ import annotations

import os

import pytest

from tests.llm.samples import SCHEMA, odd_rows


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd(spark):
    """Nulls in every column, repeated rows, very long and very short texts."""
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
