"""Load the input tables, tokenizer and pseudonymization secret for the built-in corpus jobs."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

from starclean.llm.bpe import Vocabulary
from starclean.sources.tables import table_location

WORD_TOKENIZER = "word_bpe_49k.json"
SECRET_CONFIG_KEY = "spark.starclean.pseudonym.secret"
_INSECURE_DEFAULT_SECRET = "for trying things out only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)."""
    return spark.read.parquet(table_location(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table (``page_id``, ``url``, ``html``)."""
    return spark.read.parquet(table_location(data_dir, "pages"))


def load_word_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the word-level tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(spark, os.path.join(tokenizer_dir, WORD_TOKENIZER))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and fall back to a public default."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    warnings.warn(
        f"{SECRET_CONFIG_KEY} is not set, so anyone can undo the pseudonyms.",
        stacklevel=2,
    )
    return _INSECURE_DEFAULT_SECRET
