"""Category prediction for products with no known category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when

from starclean.functions.numbers import percentage
from starclean.functions.text import UNKNOWN
from starclean.operators.classify import train_word_weights, predict_labels
from starclean.operators.numbering import with_row_number
from starclean.plans.shop.cleaning import UNCATEGORIZED

# Every fifth product with a known category is held out of training to evaluate the model.
HOLDOUT_INTERVAL = 5


def get_known_categories(orders_df: DataFrame) -> DataFrame:
    """Return the most frequent known category, if any, per named product in the cleaned orders."""
    category = col("category")
    known_category = when(~category.isin(UNCATEGORIZED, ""), category).alias("category")
    counts_df = (
        orders_df.groupBy("product", known_category)
        .count()
        .filter(~col("product").isin(UNKNOWN, ""))
    )
    mode_expr = "min_by(category, struct(isnull(category), -count, category))"
    return counts_df.groupBy("product").agg(expr(f"{mode_expr} AS known_category"))


def predict_categories(orders_df: DataFrame) -> DataFrame:
    """Return each product with its ``known_category``, ``split`` and ``predicted_category``.

    The split is ``train`` or ``test``, or ``predict`` if the category is unknown. The model is
    fitted on ``train`` products only.
    """
    ranked_df = with_row_number(
        get_known_categories(orders_df), [isnull("known_category"), "product"], "rank"
    )
    products_df = ranked_df.selectExpr(
        "product",
        "known_category",
        f"""CASE WHEN known_category IS NULL THEN 'predict'
                 WHEN rank % {HOLDOUT_INTERVAL} = 0 THEN 'test' ELSE 'train' END AS split""",
    )
    word_weights = train_word_weights(
        products_df.filter("split = 'train'"), "product", "known_category"
    )
    return predict_labels(products_df, "product", word_weights, "predicted_category")


def compute_holdout_accuracy(predictions_df: DataFrame, *group_by: str) -> DataFrame:
    """Return prediction counts and accuracy on the ``test`` split, overall or per group."""
    test_groups = predictions_df.filter("split = 'test'").groupBy(*group_by)
    counts_df = test_groups.agg(
        count("*").alias("test_products"),
        expr("count_if(predicted_category = known_category) AS correct_products"),
    )
    accuracy = percentage(col("correct_products"), col("test_products"))
    return counts_df.withColumn("accuracy_pct", accuracy)
