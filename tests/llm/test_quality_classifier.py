import zlib
from random import Random

import numpy as np
import pytest

from flatledger.llm import attention, passages, queries
from flatledger.llm.attention import GatedAttention, TrainingConfig
from flatledger.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(
        5, TrainingConfig(embedding=4, attention=3), rng
    )
    weights = {
        name: rng.standard_normal(values.shape)
        for name, values in initial_weights.items()
    }
    instances = rng.standard_normal((9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides):
        _, logits = attention.attention_pool(
            *attention.forward(weights | overrides, instances)[-2:], offsets
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in attention.compute_gradients(
        weights, instances, offsets, labels
    ).items():
        delta = 1e-6 * rng.standard_normal(gradient.shape)
        loss_diff = compute_loss({name: weights[name] + delta}) - compute_loss(
            {name: weights[name] - delta}
        )
        assert loss_diff == pytest.approx(2 * (gradient * delta).sum(), rel=1e-4)


def test_passages_cover_text_and_are_encoded_independently():
    text = generate_text(Random(1), 500) + " 😀"
    chunks = list(passages.split_passages(text))
    assert "".join(chunks) == text and max(map(len, chunks)) <= passages.PASSAGE_CHARS
    chunks += ["", " ", "b a b", "a b a", "a"]
    assert np.array_equal(
        passages.encode(chunks),
        np.concatenate([passages.encode([chunk]) for chunk in chunks]),
    )


def test_attention_finds_single_low_quality_passage_in_long_document(spark):
    rng, rows, noisy_indices = Random(3), [], {}
    for doc_id in range(300):
        chunks = [generate_text(rng, 100)[:400] for _ in range(rng.randint(6, 14))]
        if doc_id % 2:
            # Replace one passage with synthetic low-quality text.
            noisy_indices[doc_id] = rng.randrange(len(chunks))
            chunks[noisy_indices[doc_id]] = (
                generate_text(rng, 100).upper().replace(" ", "$$ ")[:400]
            )
        rows.append((doc_id, "".join(chunks)))
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    model = fit_quality_model(make_documents_df(spark, rows), labels_df)
    held_out = score_quality(make_documents_df(spark, rows[200:]), model).collect()
    assert all((row.score < 0.5) == (row.doc_id in noisy_indices) for row in held_out)
    assert (
        np.mean(
            [
                row.top_passage == noisy_indices[row.doc_id]
                for row in held_out
                if row.doc_id in noisy_indices
            ]
        )
        > 0.9
    )


def test_held_out_sample_documents_have_high_per_class_recall(spark, sample_folder):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert not any(
        rows_by_id[doc_id].held_out
        for doc_id, *_ in queries.read_training_labels(spark, sample_folder).collect()
    )
    labels = read_sample_rows(sample_folder, "labels", "doc_id", "quality")
    for target in (0, 1):
        test_rows = [
            rows_by_id[doc_id]
            for doc_id, label in labels
            if label == target and rows_by_id[doc_id].held_out
        ]
        assert np.mean([row.predicted == target for row in test_rows]) > 0.9


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    labels = [
        (1, 0),
        (2, 0),
        (2, 1),
        (4, 1),
        (5, 1),
        (5, 1),
        (3, None),
        (None, 1),
        (9, 0),
    ]
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        training=TrainingConfig(steps=50),
    )
    scores = [
        (row.text or "", row.score) for row in score_quality(docs_df, model).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        score == pytest.approx(dict(scores)[text], abs=1e-6) for text, score in scores
    )
    filtered_df = filter_by_quality_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(score >= 0.5 for _, score in scores) < len(scores)
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_training_sample_respects_size_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        GatedAttention,
        "fit",
        lambda instances, offsets, *_: sample_sizes.append(
            (len(offsets) - 1, len(instances))
        ),
    )
    docs_df = make_documents_df(
        spark, [(doc_id, "word " * 200) for doc_id in range(50)]
    )
    labels_df = docs_df.selectExpr("doc_id", "1 AS quality")
    fit_quality_model(docs_df, labels_df, max_documents=7)
    fit_quality_model(docs_df, labels_df, max_passages=14)
    assert sample_sizes == [(7, 21), (4, 12)]


def test_model_fit_on_empty_input_rejects_nothing(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in score_quality(
            make_documents_df(spark, [(1, "text")]), model
        ).collect()
    ] == [0.5]
    assert score_quality(make_documents_df(spark, []), model).collect() == []
