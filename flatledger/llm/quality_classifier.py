"""Score document quality with a network that attends over passages and is trained on document-level labels."""

from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct

from flatledger.llm import passages
from flatledger.llm.attention import (
    GatedAttention,
    TrainingConfig,
    attention_pool,
    sigmoid,
)
from flatledger.llm.batches import lengths_to_offsets, text_chunk_slices
from flatledger.llm.frames import (
    unique_column_name,
    sample_labelled_documents,
    stored,
    text_or_empty,
    with_struct_fields,
)

_PORTION_BYTES = 1024 * 1024
_PASSAGE_BATCH_SIZE = 512

_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "n_passages": pa.int64(), "top_passage": pa.int64()}
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    training: TrainingConfig | None = None,
) -> GatedAttention:
    """Train a model to predict the 0/1 column `label` from text alone.

    Training uses whole documents from a deterministic sample of at most `max_documents` labelled documents,
    capped at `max_passages` passages in total. Without labels, the model scores every document 0.5.
    """
    count_expr = (
        f"greatest(ceil(length(text) / {passages.PASSAGE_CHARS}), 1) AS n_passages"
    )
    sample = stored(
        sample_labelled_documents(docs, labels, label, max_documents).selectExpr(
            "*", count_expr
        )
    )
    sizes = (
        sample.groupBy("lot")
        .agg(F.sum("n_passages").alias("size"))
        .where(f"size <= {max_passages}")
    )
    selected = sizes.selectExpr("lot", "sum(size) OVER (ORDER BY lot) AS total").where(
        f"total <= {max_passages}"
    )

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            bags = []
            for chunk in text_chunk_slices(texts, _PORTION_BYTES):
                vectors, starts = _featurize_texts(texts[chunk].to_pylist())
                bags += (
                    bag.tobytes()
                    for bag in np.split(
                        np.concatenate(list(vectors), dtype="<f2"), starts[1:-1]
                    )
                )
            yield pa.array(bags, pa.binary())

    train = sample.join(broadcast(selected), "lot").select(
        "lot", "label", "n_passages", encode("text").alias("bag")
    )
    bags = sorted(train.collect())
    instances = np.frombuffer(b"".join(bag.bag for bag in bags), "<f2").reshape(
        -1, passages.NUM_FEATURES
    )
    starts = lengths_to_offsets([bag.n_passages for bag in bags])
    targets = np.array([bag.label for bag in bags])
    return GatedAttention.fit(instances, starts, targets, training or TrainingConfig())


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add `score` (0 to 1), `n_passages` and `top_passage`, the zero-based index of the highest-attention passage.

    Every passage contributes to the score. A null or empty text is scored as one empty passage.
    """

    @arrow_udf("score double, n_passages bigint, top_passage bigint")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunk_slices(texts, _PORTION_BYTES):
                vectors, starts = _featurize_texts(texts[chunk].to_pylist())
                attention, logits = attention_pool(
                    *np.concatenate(
                        list(map(model.judge, vectors)), axis=1, dtype=float
                    ),
                    starts,
                )
                top_passages = [
                    attention[start:end].argmax() for start, end in pairwise(starts)
                ]
                yield pa.StructArray.from_arrays(
                    [sigmoid(logits), np.diff(starts), top_passages],
                    type=_PREDICTION_TYPE,
                )

    return with_struct_fields(docs, predict(text_or_empty()))


def filter_by_quality_score(
    docs: DataFrame, model: GatedAttention, min_score: float = 0.5
) -> DataFrame:
    """Return the documents scoring at least `min_score`, preserving the input schema."""
    row_col = unique_column_name(docs, "_row")
    scored = score_quality(docs.select(struct("*").alias(row_col), "text"), model)
    return scored.where(col("score") >= min_score).select(f"{row_col}.*")


def _featurize_texts(texts: Sequence[str]) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return batches of passage feature vectors and the offset of each text's first passage."""
    bags = [list(passages.split_passages(text)) for text in texts]
    return map(
        passages.encode, batched(chain(*bags), _PASSAGE_BATCH_SIZE)
    ), lengths_to_offsets(list(map(len, bags)))
