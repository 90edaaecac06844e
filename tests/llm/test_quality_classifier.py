import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from cohortspark.llm import queries
from cohortspark.llm.byte_network import PADDING, Architecture, ByteNetwork, Weights
from cohortspark.llm.quality_classifier import (
    Training,
    fit_classifier,
    sample_labelled_texts,
    load_classifier,
    save_classifier,
    with_quality_score,
)
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, counted, documents, generate_text

SMALL_ARCHITECTURE = Architecture(
    chunk_bytes=16, overlap=3, width=3, filters=4, hidden=3
)
FAST_TRAINING = Training(steps=10, batch_size=4)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    shapes = (
        values.shape
        for values in ByteNetwork.untrained(SMALL_ARCHITECTURE, rng).weights
    )
    return ByteNetwork(
        SMALL_ARCHITECTURE, Weights(*(rng.normal(0.1, 0.4, shape) for shape in shapes))
    )


def test_chunks_cover_all_text_windows(network):
    texts = [
        bytes(range(33, 33 + size)).decode() for size in (0, 2, 15, 16, 17, 29, 30, 90)
    ]
    chunks, offsets = network.chunks(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        decoded = [
            bytes(chunk[chunk != PADDING].tolist()).decode()
            for chunk in chunks[start:stop]
        ]
        assert decoded and all(chunk in text for chunk in decoded)
        assert all(
            any(text[i : i + 3] in chunk for chunk in decoded) for i in range(len(text))
        )


def test_gradient_matches_finite_differences(network):
    texts = pa.array(["", "abc", generate_text(0, 9)])
    labels = np.array([1.0, 0.0, 1.0])
    sample_weights = np.array([0.2, 0.3, 0.5])
    rng = np.random.default_rng(1)
    for name, grad in network.gradient(texts, labels, sample_weights)._asdict().items():
        direction = rng.normal(size=grad.shape)
        losses = []
        for step in (1e-7, -1e-7):
            perturbed = network.weights._replace(
                **{name: getattr(network.weights, name) + step * direction}
            )
            probs = ByteNetwork(SMALL_ARCHITECTURE, perturbed).probabilities(texts)
            losses.append(
                -sample_weights @ np.log(np.where(labels == 1, probs, 1 - probs))
            )
        assert (grad * direction).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-7, rel=1e-4
        )


def test_long_text_suffix_affects_score(network):
    baseline_score, changed_score = network.probabilities(
        pa.array(
            [generate_text(0, 30_000) + suffix for suffix in ("aaaaaaaa", "#$%&#$%&")]
        )
    )
    assert baseline_score != changed_score


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    texts = documents(spark, [(doc_id, "x" * 100) for doc_id in range(50)]).selectExpr(
        "doc_id AS id", "text"
    )
    labels = spark.range(-500, 500).selectExpr("id", "1d AS label")
    assert sample_labelled_texts(texts, labels, Training(max_rows=20)).num_rows == 20
    assert (
        sample_labelled_texts(texts, labels, Training(max_bytes=750))[
            "text"
        ].to_pylist()
        == ["x" * 100] * 7
    )


def test_scores_all_rows_with_edge_case_documents_and_labels(spark, odd_docs, tmp_path):
    label_rows = [
        (1, 0),
        (7, 1),
        (7, 1),
        (8, 0),
        (8, 1),
        (9, None),
        (13, 0),
        (14, 9),
        (None, 1),
        (404, 1),
    ]
    labels = create_local_dataframe(spark, label_rows, "doc_id long, score int")
    network = fit_classifier(
        odd_docs, labels, "score", SMALL_ARCHITECTURE, FAST_TRAINING
    )
    save_classifier(spark, network, str(tmp_path))
    scored = with_quality_score(
        odd_docs, load_classifier(spark, str(tmp_path))
    ).collect()

    assert len(scored) == len(EDGE_CASE_ROWS)
    for row in scored:
        assert row.score == pytest.approx(
            network.probabilities(pa.array([row.text or ""]))[0]
        )
        assert 0 < row.score < 1 and row.predicted == (row.score >= 0.5)
    retrained = fit_classifier(
        odd_docs.repartition(3),
        labels.repartition(2),
        "score",
        SMALL_ARCHITECTURE,
        FAST_TRAINING,
    )
    assert all(map(np.array_equal, retrained.weights, network.weights))


def test_scores_default_to_half_without_labels(spark, odd_docs, no_docs):
    network = fit_classifier(
        no_docs,
        create_local_dataframe(spark, [], "doc_id long, quality int"),
        "quality",
    )
    assert counted(with_quality_score(odd_docs, network), "score", "predicted") == {
        (0.5, 1): len(EDGE_CASE_ROWS)
    }
    assert with_quality_score(no_docs, network).collect() == []


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, tables, texts, tmp_path
):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    holdout_ids = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    flipped = when(col("doc_id").isin(holdout_ids), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_documents(spark, tables).write.parquet(f"{tmp_path}/documents.parquet")
    scores, flipped_label_scores = (
        queries.quality_scores(spark, folder).toPandas().sort_values("doc_id")
        for folder in (tables, str(tmp_path))
    )
    holdout = scores[scores.held_out].merge(labels.toPandas())

    assert list(scores.doc_id) == sorted(texts) and list(
        scores.doc_id[scores.held_out]
    ) == sorted(holdout_ids)
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9
    np.testing.assert_allclose(flipped_label_scores.score, scores.score, atol=1e-12)
