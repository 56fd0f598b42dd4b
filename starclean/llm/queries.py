"""Queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, sha2

from starclean.llm import bpe, language, stages
from starclean.llm.extraction import extract_text
from starclean.llm.inputs import (
    get_pseudonym_secret,
    read_documents,
    read_pages,
    load_word_vocabulary,
)
from starclean.llm.jaccard import jaccard_join
from starclean.llm.license_templates import TEMPLATES
from starclean.llm.licenses import scan_licenses
from starclean.llm.pii import pseudonymize
from starclean.llm.quality import evaluate_quality
from starclean.llm.token_files import read_token_files, write_token_files
from starclean.runtime.scratch import new_scratch_path

EOS_TOKEN_ID = 2
# License names whose individual occurrences are counted in the license report.
BASE_LICENSE_NAMES = ("MIT License", "Apache License", "General Public License")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("text_key")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third ``held_out`` from training as a test set."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions_df = language.with_language_predictions(
        docs, language.train(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its personal data replaced, and the number and kinds of the values."""
    docs = read_documents(spark, data_dir)
    return pseudonymize(
        docs, get_pseudonym_secret(spark), mistyped_cards=True
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(pii_kinds)) AS n_replaced",
        "array_join(array_sort(array_distinct(pii_kinds)), ',') AS kinds",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text, along with its length."""
    extracted_df = extract_text(read_pages(spark, data_dir))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of 512 to 8,192 tokens."""
    return stages.pack_sequences(spark, read_documents(spark, data_dir), data_dir)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, best score and offsets of the three most common names."""
    base_indices = [
        i
        for i, template in enumerate(TEMPLATES)
        if template.wording in BASE_LICENSE_NAMES
    ]
    base_matches = F.filter("matches", lambda match: match.template.isin(base_indices))
    scanned_df = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its cluster of exact and near duplicates."""
    members_df = jaccard_join(read_documents(spark, data_dir)).members
    return members_df.select("doc_id", "n_shingles", "component_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back to report offsets and checksums."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        load_word_vocabulary(spark),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        bpe.to_id_array("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of its token IDs and decoded text."""
    vocabulary = load_word_vocabulary(spark)
    decoder = bpe.make_text_decoder(spark, vocabulary)
    return bpe.encode(
        read_documents(spark, data_dir), vocabulary, derived=decoder
    ).select(
        "doc_id",
        bpe.to_id_array("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
