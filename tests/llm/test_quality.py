"""Test the quality classifier on held-out documents and against a NumPy reference."""

import random

import numpy as np
import pytest

from signalwatch.llm.corpus import read_labels
from signalwatch.llm.quality import (
    MIN_VARIANCE,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from signalwatch.llm.queries import quality_scores
from tests.llm.texts import random_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_of_both_classes(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        read_labels(spark, sample_dir), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.1


def test_scores_match_regularized_discriminant_analysis(spark, documents):
    rng = random.Random(0)
    texts = [random_text(rng, rng.randint(5, 40 + 20 * (n % 2))) for n in range(80)]
    docs_df = documents(enumerate(texts))
    labels = [(n, n % 2) for n in range(80)]
    dirty_labels_df = spark.createDataFrame(
        [*labels, (0, 0), (1, None), (None, 1), (999, 0)], LABEL_SCHEMA
    )
    model = fit_quality_model(docs_df, dirty_labels_df, pooling=0.3, shrinkage=0.2)

    features = np.array([document_statistics(text) for text in texts])
    class_covariances = [np.cov(features[label::2].T, bias=True) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        covariance = 0.8 * (
            0.7 * class_covariances[label] + 0.3 * sum(class_covariances) / 2
        )
        covariance += 0.2 * np.diag(np.maximum(features.var(axis=0), MIN_VARIANCE))
        centered = features - features[label::2].mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        densities.append(
            np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        row.score for row in score_quality(docs_df, model).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_scores_edge_case_rows(spark, documents):
    rows = [
        (0, None),
        (1, ""),
        (1, ""),
        (None, "😀"),
        (2, "Fine prose."),
        (3, "!! " * 500_000),
    ]
    docs_df = documents(rows)
    model = fit_quality_model(
        docs_df, spark.createDataFrame([(2, 1), (3, 0)], LABEL_SCHEMA)
    )
    scored_rows = (
        score_quality(docs_df, model).select("score", "predicted", "size").collect()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted, _ in scored_rows
    )
    assert scored_rows[0] == scored_rows[1] == scored_rows[2]
    assert [(row.predicted, row.size) for row in scored_rows[4:]] == [
        (1, "extra"),
        (0, "extra"),
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, documents, labels, score
):
    docs_df = documents([(0, "a"), (1, "b c")])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    for row in score_quality(docs_df, model).collect():
        assert (row.score, row.predicted) == (pytest.approx(score), 1)
    assert score_quality(documents([]), model).isEmpty()
