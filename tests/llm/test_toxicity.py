"""Tests for the toxicity model, including accuracy on held-out labels. The insults are fake."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapworks.llm import toxicity
from lapworks.llm.corpus import TABLES
from lapworks.llm.queries import toxicity_scores
from tests.builders import frame, values, write_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_as_dicts,
    stored,
    with_clashing_columns,
)

INSULTS = ["snarfwit", "Grumblehead!", "(dolt)"]
TEXTS = [
    f"{generate_text(60, number)} {INSULTS[number % 3] if number % 5 == 0 else ''}"
    for number in range(1, 601)
]


def labels(spark, label_rows):
    return frame(
        spark,
        TABLES["labels"],
        [{"doc_id": key, "toxic": label} for key, label in label_rows],
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with positive labels for half the toxic texts and no negative labels."""
    positive_labels = labels(
        spark, [(doc_id, 1) for doc_id in [*range(10, 601, 10), 10, None]]
    )
    docs = with_clashing_columns(
        documents(spark, TEXTS + EDGE_CASE_TEXTS), "toxic", "unlabelled"
    )
    return toxicity.fit_toxicity(docs, positive_labels, prior=0.2)


def test_drops_unlabelled_toxic_texts_and_keeps_clean_texts(spark, model):
    docs = with_clashing_columns(documents(spark, TEXTS), "score", "toxic")
    filtered_df = toxicity.drop_toxic(docs.union(docs), model)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == sorted(
        [n for n in range(1, 601) if n % 5] * 2
    )


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    long_toxic_text = generate_text(50_000, 1) + " snarfwit" * 500
    scored_df = documents(spark, [*EDGE_CASE_TEXTS, long_toxic_text]).withColumn(
        "s", model.score(F.col("text"))
    )
    *clean_scores, toxic_score = (
        score for _, score in values(scored_df, "doc_id", "s")
    )
    assert (
        clean_scores[0] == clean_scores[1]
        and 0 <= min(clean_scores) <= max(clean_scores) < 0.5
        and 0.7 < toxic_score <= 1
    )


def test_risk_lower_bound_prevents_overfitting():
    """Each toxic example has a unique term whose weight would keep growing under unbounded risk."""
    is_toxic = np.arange(100) < 20
    features = toxicity.SparseFeatures(100, np.arange(20), np.arange(20), np.ones(20))
    config = toxicity.TrainingConfig(steps=500)
    weights, _ = toxicity.minimise_risk(features, 20, is_toxic, ~is_toxic, 0.2, config)
    assert weights.max() < config.steps * config.learning_rate / 10


def test_capped_samples_produce_same_model_regardless_of_partitioning(
    spark, scattered_spark
):
    config = toxicity.TrainingConfig(max_toxic=60, max_unlabelled=300, max_terms=5)
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1, 601)]
    models = [
        toxicity.fit_toxicity(
            documents(session, TEXTS), labels(session, label_rows), None, config
        )
        for session in (spark, scattered_spark)
    ]
    assert models[0] == models[1] and len(models[0].terms) == 5


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (2, None)], [(999, 1)], [(1, 1)], [(4, 1), (5, 0)]]
)
def test_keeps_all_documents_without_training_signal(spark, marks):
    docs = documents(spark, EDGE_CASE_TEXTS[:6])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.fit_toxicity(docs, labels(spark, marks))
        ).count()
        == 6
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores = {
        row["doc_id"]: row for row in collect_as_dicts(toxicity_scores(spark, data_dir))
    }
    docs = stored(data_dir, "documents")
    label_rows = stored(data_dir, "labels")
    assert len(scores) == len(docs)
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.7)

    held_out = [label for label in label_rows if scores[label["doc_id"]]["held_out"]]
    outcomes = [
        (label["toxic"], scores[label["doc_id"]]["predicted"]) for label in held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 2 * outcomes.count(
        (1, 0)
    ) and true_positives >= 9 * outcomes.count((0, 1))

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    write_file(tmp_path / "labels.parquet", TABLES["labels"], label_rows)
    write_file(tmp_path / "documents.parquet", TABLES["documents"], docs)
    assert {
        row["doc_id"]: row
        for row in collect_as_dicts(toxicity_scores(spark, str(tmp_path)))
    } == scores
