"""End-to-end tests for the pipeline stages, and for the built-in queries on the sample tables."""

import html
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starclean.llm import queries, stages
from starclean.llm.inputs import SECRET_CONFIG_KEY, read_documents, read_pages
from starclean.runtime.scratch import store
from tests.llm.support import EDGE_CASE_ROWS, documents, mutate_text, generate_text

STAGES = [
    ("language", stages.identify_language),
    ("quality", stages.filter_quality),
    ("duplicates", stages.drop_near_duplicates),
    ("personal data", stages.pseudonymize),
    ("packing", stages.pack_sequences),
]
# The email address and the corrupted text are synthetic test data.
INJECTED_DOCS = [
    (101, "чужой язык " * 60, None),
    (102, " | ".join(dict.fromkeys(generate_text("menu").split())), "ka"),
    (103, generate_text(0, 150), "ka"),
    (104, mutate_text(generate_text(1, 150), 1, 2), "ka"),
    (105, f"{generate_text('letter', 150)} jo@example.com", None),
]


@pytest.fixture(autouse=True)
def secret(spark):
    spark.conf.set(SECRET_CONFIG_KEY, "made up for the tests")
    yield
    spark.conf.unset(SECRET_CONFIG_KEY)


def test_each_stage_transforms_previous_stage_output(spark, tokenizer):
    rows = [
        *((n, generate_text(n, 150), "ka") for n in range(100)),
        *INJECTED_DOCS,
        *EDGE_CASE_ROWS,
    ]
    stage_dfs = [documents(spark, rows).withColumn("n_chars", lit(0))]
    for _, stage in STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], "unused")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw_ids, after_language, after_quality, after_dedup, after_pii, _ = (
        {row.doc_id for row in df.collect()} for df in stage_dfs
    )
    assert (raw_ids - after_language) & set(range(200)) == {101}
    assert (after_language - after_quality) & set(range(200)) == {102}
    assert after_quality - after_dedup == {103, 104} and after_pii == after_dedup

    cleaned_rows = stage_dfs[-2].collect()
    assert all(
        "jo@example" not in row.text and row.n_chars == len(row.text)
        for row in cleaned_rows
    )
    token_count = sum(
        len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        for row in cleaned_rows
    )
    assert stage_dfs[-1].agg(F.sum("n_tokens")).first()[0] == token_count


def test_fully_filtered_corpus_produces_empty_output(spark):
    docs = documents(spark, [(None, None, None), (1, "", "ka")])
    assert stages.run_stages(docs, STAGES, "unused").collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, larger_sample_dir):
    predictions_df = queries.language_id(spark, larger_sample_dir).filter("held_out")
    rows = predictions_df.join(
        read_documents(spark, larger_sample_dir), "doc_id"
    ).collect()
    assert len(rows) > 250 and sum(
        row.lang_pred == row.lang for row in rows
    ) > 0.97 * len(rows)


def test_quality_verdicts_match_sample_labels(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    verdicts_df = queries.perplexity_quality(spark, larger_sample_dir).filter(
        "n_words >= 50"
    )
    pass_rates_df = (
        verdicts_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_main_text_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    pages_df = read_pages(spark, sample_dir).join(
        queries.main_text(spark, sample_dir), "page_id"
    )
    for page in pages_df.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )
