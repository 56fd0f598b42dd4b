"""Corpus preprocessing pipeline, from raw documents to the layout of packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from starclean.llm import stages
from starclean.llm.inputs import read_documents

STAGES = [
    ("language_id", stages.identify_language),
    ("quality_rules", stages.filter_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("pii", stages.pseudonymize),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, passing data between stages as Parquet."""
    return stages.run_stages(read_documents(spark, sf_dir), STAGES, sf_dir)
