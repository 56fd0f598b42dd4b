"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from starclean.llm import bpe, jaccard, language, packing, pii, quality
from starclean.llm.inputs import get_pseudonym_secret, load_word_vocabulary
from starclean.runtime.scratch import ScratchWorkspace, store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop documents in no known language.

    Null texts and texts without letters are dropped. If no document is labelled, all are dropped.
    """
    return language.filter_by_language_confidence(docs, language.train(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity band."""
    return quality.filter_by_quality(docs, quality.evaluate_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest ``doc_id`` and empty texts."""
    return jaccard.deduplicate_by_component(docs, jaccard.jaccard_join(docs).members)


def pseudonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, keeping every row and updating ``n_chars``."""
    nested_df = docs.select("text", struct("*").alias("row"))
    updated_row = col("row").withField("text", col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(n_chars_type)
        )
    pseudonymized_df = pii.pseudonymize(
        nested_df, get_pseudonym_secret(spark), mistyped_cards=True
    )
    return pseudonymized_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences, with one end token each."""
    with ScratchWorkspace() as workspace:
        encoded = bpe.encode(docs, load_word_vocabulary(spark), workspace)
        return packing.pack_documents(
            encoded.withColumn("n_tokens", bpe.to_id_array("ids") + 1)
        )


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order, writing each result to Parquet and reading it back for the next."""
    *upstream_stages, (_, final_stage) = stages
    with ScratchWorkspace() as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(docs.sparkSession, docs, data_dir))
        return store(final_stage(docs.sparkSession, docs, data_dir))
