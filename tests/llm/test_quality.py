"""Test the attention network's gradients and evaluate the classifier on held-out documents."""

import zlib

import numpy as np
import pytest

from frostline.llm import attention
from frostline.llm.quality import fit_quality_model, quality_scores
from frostline.sources.reports import create_local_dataframe
from tests.helpers import assert_same_rows, read_rows, collect_tuples
from tests.llm import plain_quality
from tests.llm.corpora import (
    LABEL_SCHEMA,
    write_corpus,
    documents,
    edge_case_texts,
    random_text,
)

# Synthetic spam used as low-quality text.
SPAM = " ".join(["BUY!!! $$$NOW$$$"] * 40)


def make_text_with_spam(doc_id):
    return (
        f"{random_text(doc_id, 64 * (doc_id % 5))} {SPAM} {random_text(-doc_id, 200)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (i, make_text_with_spam(i) if i % 3 == 0 else random_text(i, 5 * i))
        for i in range(90)
    ]
    labels = [(i, int(i % 3 != 0), None) for i in range(95)] + [
        (None, 0, 0),
        (1, None, 0),
    ] * 2
    docs = documents(spark, texts + edge_case_texts())
    return fit_quality_model(docs, create_local_dataframe(spark, LABEL_SCHEMA, labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(
        5, attention.TrainingConfig(embedding=4, attention=3)
    )
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    instances = rng.normal(size=(8, 5))
    sizes = np.array([3, 1, 4])
    labels = np.array([1, 0, 0.5])

    def loss(overrides):
        score = attention.forward(weights | overrides, instances, sizes)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in attention.compute_gradients(
        weights, instances, sizes, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4)


def test_attention_detects_spam_at_end_of_long_text(spark, model):
    clean_text = random_text(500, 3_000)
    scored = model.score(
        documents(spark, [(1, clean_text), (2, f"{clean_text} {SPAM}")])
    )
    clean_row, spam_row = scored.orderBy("doc_id").collect()
    assert (clean_row.predicted, spam_row.predicted) == (1, 0)
    assert (
        sum(spam_row.attention) == pytest.approx(1, abs=1e-4)
        and sum(spam_row.attention[-2:]) > 0.5
    )


def test_edge_case_rows_are_scored_from_text_only(spark, model):
    texts = edge_case_texts()
    rows = collect_tuples(model.score(documents(spark, texts)).select("text", "score"))
    scores = {text or "": score for text, score in rows}
    assert len(rows) == len(texts)
    assert all(
        0 <= score <= 1 and score == pytest.approx(scores[t or ""]) for t, score in rows
    )


def test_scores_match_reference(spark, model):
    texts = [
        *edge_case_texts(),
        (1, f"{random_text(1, 129)} {SPAM}"),
        (2, "  Averyveryverylongword 42 42\n"),
    ]
    for text, score in collect_tuples(
        model.score(documents(spark, texts)).select("text", "score")
    ):
        assert score == pytest.approx(plain_quality.score(model, text), abs=1e-4)


def test_filter_drops_spam_and_preserves_input_columns(spark, model):
    clean_texts = [(1, random_text(600, 200))] * 2
    filtered = model.keep(
        documents(spark, [*clean_texts, (2, make_text_with_spam(601))])
    )
    assert_same_rows(filtered, documents(spark, clean_texts).toArrow())


def test_held_out_accuracy_on_sample_corpus(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    true_labels = {
        doc_id: quality for doc_id, quality, _ in read_rows(data_dir, "labels")
    }
    rows = collect_tuples(quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, held_out, *_ in rows
    )
    for label in (0, 1):
        predictions = [
            row[3] for row in rows if row[1] and true_labels.get(row[0]) == label
        ]
        assert np.mean(np.array(predictions) == label) >= 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    texts = [(i, random_text(i, 30)) for i in range(30)]
    labels = [(i, 0, 0) for i in range(30) if zlib.crc32(str(i).encode()) % 3 == 1]
    scores = quality_scores(spark, write_corpus(tmp_path, texts, labels))
    assert {row[2:4] for row in collect_tuples(scores)} == {(0.5, 1)}


def test_training_sample_respects_max_bytes(spark):
    docs = documents(spark, [(1, SPAM)])
    labels = create_local_dataframe(spark, LABEL_SCHEMA, [(1, 0, 0)])
    predictions = (
        fit_quality_model(docs, labels, max_bytes=limit).score(docs).first().predicted
        for limit in (len(SPAM), len(SPAM) - 1)
    )
    assert list(predictions) == [0, 1]


def test_job_handles_empty_table(spark, tmp_path):
    assert quality_scores(spark, write_corpus(tmp_path, [], [(1, 1, 0)])).isEmpty()


def test_scoring_overwrites_only_output_columns(spark, model):
    docs = documents(spark, [(1, random_text(1, 80))])
    other_columns = [name for name in docs.columns if name != "score"]
    assert_same_rows(
        model.score(docs).select(other_columns), docs.select(other_columns).toArrow()
    )
