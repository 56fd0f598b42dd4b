"""Classify short texts using word weights learned from labelled examples.

Each word contributes to the scores of the labels it co-occurs with. The more specific a word is to
a label, the higher its weight, so ``trowel`` outweighs a brand or pack size found under many
labels. The model is a DataFrame, and training and prediction use only aggregations and one join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from starclean.operators.lookup import lookup
from starclean.runtime.scratch import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Pseudocount added to each word's total count to down-weight rare words.
SMOOTHING = 1.0
# Exponent applied to P(label | word), so one discriminative word outweighs several ambiguous ones.
SHARPNESS = 3


def train_word_weights(train_df: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Train the model, returning a ``weight`` for each co-occurring ``word`` and ``label``.

    The empty word is added to every text as a fallback. It maps only to the most frequent label,
    with zero weight, so it determines the prediction only for texts with no known words.
    """
    word_labels = train_df.select(
        _explode_words(text_col), col(label_col).alias("label")
    )
    counts = word_labels.groupBy("word", "label").agg(count("*").alias("together"))
    # Each word's window partition has only one row per label.
    prob = col("together") / (
        F.sum("together").over(Window.partitionBy("word")) + SMOOTHING
    )
    weights = counts.filter("word != ''").select(
        "word", "label", (prob**SHARPNESS).alias("weight")
    )
    top_label = expr("min_by(label, struct(-together, label)) AS label")
    fallback = (
        counts.filter("word = ''")
        .groupBy("word")
        .agg(top_label, lit(0.0).alias("weight"))
    )
    return materialize(weights.unionByName(fallback))


def predict_labels(
    df: DataFrame, text_col: str, weights: DataFrame, output_col: str
) -> DataFrame:
    """Add the highest-scoring label as ``output_col``, breaking ties by label order.

    Input rows must have distinct texts.
    """
    joined = lookup(
        df.select("*", _explode_words(text_col)), weights, ["word"], spread_by=text_col
    )
    scores = joined.groupBy(*df.columns, "label").agg(
        expr("sum(CAST(weight AS decimal(13,12))) AS support")
    )
    best_label = expr("min_by(label, struct(isnull(label), -support, label))")
    return scores.groupBy(*df.columns).agg(best_label.alias(output_col))


def _explode_words(text_col: str) -> Column:
    words = array_distinct(regexp_extract_all(lower(text_col), lit(_WORD), 0))
    return explode(array_append(words, "")).alias("word")
