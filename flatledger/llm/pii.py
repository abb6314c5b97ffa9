"""Detect and redact PII: generate candidate spans, score them with boosted trees, and apply calibrated thresholds.

Spans matched by the strict base patterns are always redacted. The classifier adds what those patterns miss,
such as national phone numbers, obfuscated addresses, keys, and card numbers adjacent to another number.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from flatledger.llm.attention import sigmoid
from flatledger.llm.batches import rows_to_batches, batches_to_rows, text_chunk_slices
from flatledger.llm.frames import text_or_empty
from flatledger.llm.pii_features import NUM_FEATURES, span_features
from flatledger.llm.pii_patterns import KINDS, Span, find_base_spans, candidate_spans
from flatledger.ml.trees import Bins, Tree, grow_tree, predict

_PORTION_BYTES = 1024 * 1024
_CANDIDATE_BATCH_SIZE = 4096

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "score": pa.float64(),
            "base": pa.bool_(),
        }
    )
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "kind": pa.int8(),
        "is_true": pa.bool_(),
        "features": pa.binary(),
    }
)


@dataclass(frozen=True)
class BoostingConfig:
    rounds: int = 80
    depth: int = 6
    learning_rate: float = 0.3
    l2: float = 1.0
    bins: int = 32


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, Platt scaling coefficients, and a probability threshold per PII kind."""

    forest: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * predict(self.forest, features) + self.intercept)


def fit_span_model(
    labeled_docs: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 50_000,
    config: BoostingConfig | None = None,
) -> SpanModel:
    """Train a classifier to predict which candidates exactly match the labeled `spans` (`start`, `end`, `kind`).

    A deterministic sample of at most `max_candidates` is split by text, with 75% used to train the trees. The
    holdout set calibrates the probabilities and sets each kind's threshold: the lowest value of at least 0.5
    that reaches `precision`. A kind that never reaches it gets only base spans.
    """
    config = config or BoostingConfig()

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for text_hash, text, spans in batches_to_rows(batches):
            true_spans = {
                (span["start"], span["end"], span["kind"])
                for span in spans or []
                if span
            }
            for span in candidate_spans(text):
                yield text_hash, KINDS.index(
                    span[2]
                ), span in true_spans, span_features([(text, span)]).tobytes()

    candidates = labeled_docs.select(
        xxhash64("text"), text_or_empty(), "spans"
    ).mapInArrow(
        lambda batches: rows_to_batches(featurize(batches), _CANDIDATES_SCHEMA),
        from_arrow_schema(_CANDIDATES_SCHEMA),
    )
    sample = (
        candidates.orderBy(*_CANDIDATES_SCHEMA.names).limit(max_candidates).toArrow()
    )
    text_hashes, kinds, labels = (
        sample[name].to_numpy() for name in ("lot", "kind", "is_true")
    )
    features = (
        np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
        .reshape(-1, NUM_FEATURES)
        .T
    )
    held_out = text_hashes % 4 == 0

    forest = (
        _fit_boosted_trees(features[:, ~held_out], labels[~held_out], config)
        if (~held_out).any()
        else []
    )
    margins, kinds, labels = (
        predict(forest, features[:, held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = _calibrate(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = [
        _threshold_for_precision(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in range(len(KINDS))
    ]
    return SpanModel(
        forest, slope, intercept, dict(zip(KINDS, thresholds, strict=True))
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column of detected PII, sorted by start and then in `KINDS` order; empty for null or empty text.

    Each span has `start` and exclusive `end` in code points, a `kind`, a `score`, and a `base` flag for strict
    pattern matches. Classifier spans never overlap each other or a base span of the same kind, and are never
    contained in a base span.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch, _PORTION_BYTES):
                yield pa.array(
                    list(_predict_spans(batch[chunk_slice].to_pylist(), model)),
                    _SPANS_TYPE,
                )

    return docs.withColumn("spans", detect_spans(text_or_empty()))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `spans` in each `text` with a placeholder for their kind, such as `[EMAIL]`. Null text stays null."""

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_redact_text, texts.to_pylist(), spans.to_pylist())), pa.string()
        )

    return docs.withColumn("text", redact_batch("text", "spans"))


def _fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> list[Tree]:
    """Fit trees by Newton boosting on the log loss."""
    features, quantiles = np.ascontiguousarray(features), np.linspace(
        0, 1, config.bins, endpoint=False
    )
    bins = Bins(
        np.quantile(np.unique(values), quantiles, method="lower") for values in features
    )
    binned = bins.of(features)
    margins = np.zeros(len(labels))
    forest = []
    for _ in range(config.rounds):
        probs = sigmoid(margins)
        histogram = partial(
            bins.histogram, features, binned, labels - probs, probs * (1 - probs)
        )
        forest.append(
            grow_tree(bins, histogram, config.depth, config.learning_rate, config.l2)
        )
        margins += forest[-1].predict(features)
    return forest


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: a logistic regression on the margins, lightly regularized towards the identity mapping."""
    inputs = np.column_stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (labels - probs) + prior - coefs)
    return float(coefs[0]), float(coefs[1])


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    thresholds = np.unique([0.5, *probs[(probs > 0.5) & labels]]).tolist()
    selections = ((threshold, labels[probs >= threshold]) for threshold in thresholds)
    return next(
        (
            threshold
            for threshold, hits in selections
            if len(hits) and hits.mean() >= precision
        ),
        np.inf,
    )


def _predict_spans(texts: Sequence[str], model: SpanModel) -> Iterator[list[tuple]]:
    candidates = list(map(candidate_spans, texts))
    text_span_pairs = (
        (text, span)
        for text, spans in zip(texts, candidates, strict=True)
        for span in spans
    )
    feature_batches = map(
        span_features, batched(text_span_pairs, _CANDIDATE_BATCH_SIZE)
    )
    probs = (
        prob
        for features in feature_batches
        for prob in model.probabilities(features).tolist()
    )
    for text, spans in zip(texts, candidates, strict=True):
        scored = zip(islice(probs, len(spans)), spans, strict=True)
        yield _select_spans(
            text,
            [
                (prob, span)
                for prob, span in scored
                if prob >= model.thresholds[span[2]]
            ],
        )


def _select_spans(text: str, accepted: list[tuple[float, Span]]) -> list[tuple]:
    """Return the base spans plus non-conflicting accepted candidates, chosen greedily by descending probability."""
    selected = [(*span, 1.0, True) for span in find_base_spans(text)]
    if accepted:
        classifier_bit = 1 << len(KINDS)
        coverage = np.zeros(len(text), np.uint16)
        for start, end, kind, _, _ in selected:
            coverage[start:end] |= 1 << KINDS.index(kind)
        for prob, (start, end, kind) in sorted(accepted, reverse=True):
            if (
                not coverage[start:end].all()
                and not (
                    coverage[start:end] & (classifier_bit | 1 << KINDS.index(kind))
                ).any()
            ):
                coverage[start:end] |= classifier_bit
                selected.append((start, end, kind, prob, False))
    return sorted(selected, key=lambda span: (span[0], KINDS.index(span[2])))


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["end"] > cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = span["end"]
    return "".join([*parts, text[cursor:]])
