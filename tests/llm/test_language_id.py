"""Test the string kernel against a set-based reference and the classifier on held-out texts."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr

from lodgelens.llm import language_id, queries
from lodgelens.llm.corpus import read_table, sample_documents
from tests.llm.corpora import make_corpus, numbered, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def reference_kernel(left, right):
    def extract_ngrams(text):
        normalized = re.sub(r"[\x00-\x60\x7b-\x7f]", " ", f" {text.lower()} ")
        return {
            normalized[i : i + n]
            for n in range(1, 5)
            for i in range(len(normalized) - n + 1)
        }

    pairs = ((extract_ngrams(a), extract_ngrams(b)) for a in left for b in right)
    similarities = [len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in pairs]
    return np.reshape(similarities, (len(left), len(right)))


def test_kernel_matches_set_based_reference():
    passages = [generate_text(seed, 30) for seed in range(10)] + ["Él está aquí", "a"]
    texts = [generate_text(seed, seed) for seed in range(70)] + [
        "ÉL ESTÁ",
        "中文 😀",
        "12",
    ]
    landmarks = language_id.Landmarks(pa.array(passages), max_gram=4)
    kernel_matrix = landmarks.kernel_times(pa.array(texts), np.eye(len(passages)))
    np.testing.assert_allclose(kernel_matrix, reference_kernel(texts, passages))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    texts = [generate_text(seed, 20).replace("a", "äo"[seed % 2]) for seed in range(20)]
    rows = [(i, text, "xy"[i % 2], None) for i, text in enumerate(texts)]
    model = language_id.fit_language_classifier(make_corpus(spark, rows), ridge=0.01)
    targets = np.eye(2)[np.arange(20) % 2]
    dual_coefficients = np.linalg.solve(
        reference_kernel(texts, texts) + 0.2 * np.eye(20), targets
    )
    unseen_texts = [generate_text(99, 30)]
    outputs = model.landmarks.kernel_times(pa.array(unseen_texts), model.coefficients)
    np.testing.assert_allclose(
        outputs, reference_kernel(unseen_texts, texts) @ dual_coefficients
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_folder, as_folder
):
    predictions_df = queries.language_identification(spark, sample_folder)
    docs_df = read_table(spark, sample_folder, "documents").join(
        predictions_df, "doc_id"
    )
    assert (
        docs_df.filter("held_out").agg(expr("avg(int(lang = lang_pred))")).first()[0]
        > 0.98
    )
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "if(held_out, 'wrong', lang) AS lang"
    )
    masked_predictions_df = queries.language_identification(
        spark, as_folder(documents=masked_df.repartition(3))
    )
    assert_same_rows(masked_predictions_df.collect(), predictions_df.collect())


def test_handles_edge_case_rows(spark, as_folder):
    rows = make_edge_case_rows()
    folder = as_folder(documents=make_corpus(spark, rows))
    result = queries.language_identification(spark, folder).collect()
    expected = [(row[0], not any(map(str.isalpha, row[1] or ""))) for row in rows]
    assert_same_rows([(row.doc_id, row.lang_pred == "und") for row in result], expected)
    assert all(
        row.lang_pred in ("en", "de", "und") and 0 <= row.score <= 1 for row in result
    )


def test_handles_missing_labels_and_empty_corpus(spark):
    model = language_id.fit_language_classifier(
        make_corpus(spark, [(1, "text", None, None)])
    )
    predictions_df = language_id.identify_languages(
        make_corpus(spark, numbered(["text"])), model
    )
    assert predictions_df.collect() == [(0, "und", 0.0)]
    assert language_id.identify_languages(make_corpus(spark, []), model).collect() == []


def test_sampling_caps_large_groups_and_keeps_all_rows_of_small_groups(spark):
    docs_df = make_corpus(
        spark, [(n, "same", "rare" if n < 7 else "hot", None) for n in range(5000)]
    )
    sample_df = sample_documents(
        docs_df.select("doc_id", "text", "lang"), 20, ("lang",)
    )
    assert dict(sample_df.groupBy("lang").count().collect()) == {"rare": 7, "hot": 20}
