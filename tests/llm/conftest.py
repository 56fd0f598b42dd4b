"""Fixtures for the word-level vocabulary used by the operators and its reference tokenizer."""

import os

import pytest
from tokenizers import Tokenizer

from starclean.llm.inputs import WORD_TOKENIZER, load_word_vocabulary
from starclean.runtime.session import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_word_vocabulary(spark)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )
