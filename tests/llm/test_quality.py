import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows
from tillwright.llm import queries
from tillwright.llm.arrays import flatten_bytes
from tillwright.llm.byte_network import (
    Weights,
    compute_chunk_spans,
    compute_gradient,
    predict,
)
from tillwright.llm.quality import fit_quality, score_quality
from tillwright.llm.sampling import sample_labelled_texts


def predict_probabilities(weights: Weights, texts: list[bytes]) -> np.ndarray:
    return predict(weights, *flatten_bytes(pa.array(texts)))


@pytest.fixture
def weights() -> Weights:
    rng = np.random.default_rng(0)
    return Weights(
        *(rng.normal(0, 0.3, param.shape) for param in Weights.untrained(3, 4, 3, rng))
    )


@pytest.mark.parametrize("length", [0, 1, 128, 129, 240, 241, 1000])
def test_chunks_overlap_and_cover_entire_text(length):
    _, starts, ends = compute_chunk_spans(np.array([0, length]))
    assert (starts[0], ends[-1]) == (0, length) and (ends[:-1] - starts[1:] >= 16).all()


def test_gradient_matches_finite_differences(weights):
    texts = [b"", b"short", random.Random(0).randbytes(500), b"ab" * 300]
    labels = np.array([0, 1, 1, 0])

    def compute_loss(perturbed_weights: Weights) -> float:
        return -np.log(
            np.abs(1 - labels - predict_probabilities(perturbed_weights, texts))
        ).mean()

    for name, gradient in compute_gradient(weights, texts, labels)._asdict().items():
        step = np.random.default_rng(1).normal(0, 1e-7, gradient.shape)
        plus, minus = (
            weights._replace(**{name: getattr(weights, name) + sign * step})
            for sign in (1, -1)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_score_is_independent_of_other_texts_in_batch(weights):
    texts = [
        random.Random(n).randbytes(size) for n, size in enumerate([0, 150_000, 7, 300])
    ]
    assert predict_probabilities(weights, texts) == pytest.approx(
        [predict_probabilities(weights, [text])[0] for text in texts]
    )


def test_detects_noise_at_end_of_long_text(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, rng.randint(5, 400)) + " $$$ ###" * 12 * (n % 2))
        for n in range(120)
    ]
    labels = spark.range(120).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    model = fit_quality(documents(spark, rows), labels, steps=120)
    long_text = generate_text(rng, 5000)
    docs = documents(spark, [(0, long_text), (1, long_text + " $$$ ###" * 12)])
    scores = dict(collect_sorted_rows(score_quality(docs, model), "doc_id", "score"))
    assert scores[0] > 0.7 and scores[1] < 0.3


def test_handles_edge_case_rows_and_labels_and_column_name_collisions(spark):
    label_rows = [
        (1, 0),
        (2, 0),
        (5, 1),
        (5, 1),
        (5, 0),
        (None, 1),
        (3, None),
        (4, 7),
        (99, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int").withColumn(
        "text", F.lit("mine")
    )
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {"score": F.lit("mine"), "label": F.lit("mine")}
    )
    model, refit_model = (
        fit_quality(docs.repartition(num_partitions), labels, steps=10)
        for num_partitions in (1, 4)
    )
    assert all(map(np.array_equal, model, refit_model))
    scores = collect_sorted_rows(score_quality(docs, model), "doc_id", "score")
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert collect_sorted_rows(
        score_quality(docs, fit_quality(docs, labels.limit(0)))
        .select("score")
        .distinct()
    ) == [(0.5,)]


def test_sampling_respects_row_and_size_limits_without_truncating_texts(spark):
    examples = spark.range(300).selectExpr(
        "lpad(id % 100, 50, '-') AS text", "id % 2 AS label"
    )
    assert (
        len(set(sample_labelled_texts(examples, 30, 10**6)["text"].to_pylist())) == 30
    )
    assert [
        len(text)
        for text in sample_labelled_texts(examples, 30, 420)["text"].to_pylist()
    ] == [50] * 8


def test_held_out_documents_are_classified_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_df = queries.quality_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.2
