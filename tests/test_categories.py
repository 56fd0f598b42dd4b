"""Tests for the category model, evaluated on held-out products."""

from collections import Counter

from starclean.plans.shop.categories import compute_holdout_accuracy, predict_categories
from starclean.plans.shop.queries import category_model_accuracy, learn_missing_category
from tests.support import rows_of, table


def collect_proposals(spark, orders):
    predictions_df = predict_categories(
        table(spark, orders, product="string", category="string")
    )
    return {product: tuple(rest) for product, *rest in rows_of(predictions_df)}


def test_holdout_accuracy_on_sample_data(spark, larger_sample_dir):
    predictions_df = learn_missing_category(spark, larger_sample_dir)
    metrics = compute_holdout_accuracy(predictions_df).first()
    assert metrics.test_products >= 100
    assert metrics.accuracy_pct >= 90

    holdout_df = predictions_df.filter("split = 'test'").select(
        "known_category", "predicted_category"
    )
    test_counts = Counter(label for label, _ in rows_of(holdout_df))
    correct_counts = Counter(
        label for label, predicted in rows_of(holdout_df) if label == predicted
    )
    by_category_df = category_model_accuracy(spark, larger_sample_dir).drop(
        "accuracy_pct"
    )
    assert set(rows_of(by_category_df)) == {
        (name, test_counts[name], correct_counts[name]) for name in test_counts
    }


def test_splits_and_predicts_without_leaking_test_labels(spark, as_if_large):
    orders = [
        ("A Pan", "Kitchen"),
        ("A Rake", "Garden"),
        ("B Pan", "Kitchen"),
        ("B Rake", ""),
    ]
    orders += [
        ("C Pan", "Kitchen"),
        ("C Pan", "Toys"),
        *[("C Pan", "Uncategorized")] * 3,
    ]
    orders += [("Unknown", "Toys"), ("", "Toys"), ("???", "Uncategorized")]
    assert collect_proposals(spark, [*orders, ("D Rake", "Secret")]) == {
        "A Pan": ("Kitchen", "train", "Kitchen"),
        "A Rake": ("Garden", "train", "Garden"),
        "B Pan": ("Kitchen", "train", "Kitchen"),
        "B Rake": (None, "predict", "Garden"),
        "C Pan": ("Kitchen", "train", "Kitchen"),
        "D Rake": ("Secret", "test", "Garden"),
        "???": (None, "predict", "Kitchen"),
    }


def test_prediction_is_null_without_training_labels(spark):
    assert collect_proposals(spark, [("Pan", "Uncategorized")]) == {
        "Pan": (None, "predict", None)
    }
