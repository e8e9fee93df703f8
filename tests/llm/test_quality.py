"""Tests for the quality classifier on held-out labels and edge-case inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from decant.llm import queries
from decant.llm.network import fit_network, fit_temperature
from decant.llm.quality import (
    compute_context_vectors,
    fit_quality_model,
    compute_pooled_vectors,
)
from decant.llm.recipe import read_table
from decant.llm.tasks import text_bytes
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import create_documents_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    scores_df = queries.quality_scores(spark, medium_data)
    labels_df = read_table(spark, medium_data, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recall_by_class = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(expr("avg(int(predicted = quality))"))
        )
    )
    assert recall_by_class[1] >= 0.97 and recall_by_class[0] >= 0.85

    read_table(spark, medium_data, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        collect_rows(scores_df),
        tolerance=1e-6,
    )


def test_edge_case_scores_depend_only_on_full_text(spark):
    # The spam text is synthetic.
    clean_text = "The river rose, and the fields were wet. "
    spam_text = "BUY$$$ NOW$$$ "
    rows = [(n, clean_text * (n + 1)) for n in range(10)] + [
        (n, spam_text * n) for n in range(10, 20)
    ]
    rows += [
        rows[0],
        (None, clean_text),
        (20, None),
        (21, ""),
        (22, clean_text * 10 + spam_text * 100_000),
    ]
    labels = [(n, int(n < 10)) for n in range(20)] + [
        (0, 1),
        (None, 0),
        (21, None),
        (22, 7),
        (99, 0),
    ]
    docs_df = create_documents_df(spark, rows)
    scored_df = fit_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), steps=300
    ).classify(docs_df, threshold=0.5)
    assert scored_df.columns == docs_df.columns
    results = collect_rows(scored_df.select("doc_id", "score", "predicted"))
    scores = {doc_id: score for doc_id, score, _ in results}
    assert len(results) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (scores[20], scores[None]) == pytest.approx((scores[21], scores[0]))
    assert {doc_id for doc_id, _, predicted in results if predicted} - {20, 21} == {
        None,
        *range(10),
    }


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [([], [], 0.5), ([(1, "a"), (2, "b")], [(1, 1), (2, 1)], 0.75)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, labels, score
):
    model = fit_quality_model(
        create_documents_df(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert_same_rows(
        create_documents_df(spark, [(5, "c")]).select(model.score("text")), [(score,)]
    )
    assert model.classify(create_documents_df(spark, [])).isEmpty()


def test_words_in_the_same_contexts_get_the_same_vector(spark):
    texts_df = create_documents_df(
        spark, [(1, "the cat sat"), (2, "the dog sat"), (3, "a tax rose")]
    ).select(text_bytes("text"))
    cat, dog, tax = compute_pooled_vectors(
        [b"cat", b"dog", b"tax"], compute_context_vectors(texts_df)
    )[:, :32]
    assert cat @ dog == pytest.approx(1) and cat @ tax < 0.6


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:1500], labels[:1500], hidden_units=16, steps=800)
    assert (
        np.mean((network.probabilities(features[1500:]) > 0.5) == labels[1500:]) > 0.93
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
