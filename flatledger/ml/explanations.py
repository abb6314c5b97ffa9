"""Decompose predictions into per-feature contributions.

Each split on a flat's decision path changes the expected value, and that change is attributed to the
split feature. Boosting starts from the district baseline, so the differences from the overall to the okrug
baseline and from the okrug to the district baseline are attributed to `okrug` and `district` respectively.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from flatledger import schemas
from flatledger.ml.boosting import points_of
from flatledger.ml.features import FEATURES
from flatledger.ml.model import PriceModel
from flatledger.ml.trees import Split, Tree, predict_leaves
from flatledger.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

EXPLANATIONS_SCHEMA = schemas.schema(
    flat_hash=schemas.STRING,
    predicted=schemas.DOUBLE,
    base_value=schemas.DOUBLE,
    **{f"from_{name}": schemas.DOUBLE for name in FEATURES},
    strongest_feature=schemas.STRING,
)


class _TreeDeltas(NamedTuple):
    """A tree's root value and each node's delta from its parent, stored by level from the leaves up."""

    splits: Sequence[Split]
    steps: Sequence[np.ndarray]
    root: float


def explain(model: PriceModel, flats_df: DataFrame) -> DataFrame:
    """Return one row per flat, where `base_value` and the `from_<feature>` columns (in roubles) sum to `predicted`."""
    forest = [_compute_tree_deltas(tree) for tree in model.forest]

    @arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        contributions = _compute_path_contributions(
            forest, points_of(pa.Table.from_struct_array(features), FEATURES)
        )
        return pa.array(contributions.T.tolist(), pa.list_(pa.float64()))

    rouble_exprs = {
        name: f"percent * credits[{index}]" for index, name in enumerate(FEATURES)
    }
    rouble_exprs["okrug"] += " + okrug_level - base_value"
    rouble_exprs[
        "district"
    ] += f" + district_level - okrug_level + percent * credits[{len(FEATURES)}]"
    magnitudes_sql = ", ".join(
        f"struct(abs(from_{name}) AS size, '{name}' AS name)" for name in FEATURES
    )
    return (
        model.predict_from_inputs(model.levels.inputs(flats_df))
        .withColumns(
            {
                "credits": compute_contributions("features"),
                "base_value": lit(model.levels.overall),
            }
        )
        .selectExpr(
            "flat_hash",
            "predicted",
            "base_value",
            *(f"{sql} AS from_{name}" for name, sql in rouble_exprs.items()),
        )
        .withColumn("strongest_feature", expr(f"greatest({magnitudes_sql}).name"))
    )


def _compute_tree_deltas(tree: Tree) -> _TreeDeltas:
    # A node's value is the weighted mean of its leaves. The epsilon keeps it defined for nodes with no training rows.
    deltas = []
    values = tree.values
    weights = tree.weights + 1e-9
    for _ in tree.splits:
        parent_values = np.average(
            values.reshape(-1, 2), axis=1, weights=weights.reshape(-1, 2)
        )
        deltas.append(values - parent_values.repeat(2))
        values = parent_values
        weights = weights[::2] + weights[1::2]
    return _TreeDeltas(tree.splits, deltas, values[0])


def _compute_path_contributions(
    forest: Sequence[_TreeDeltas], points: np.ndarray
) -> np.ndarray:
    """Return a feature-by-sample contribution matrix, with an extra last row for the sum of the root values."""
    contributions = np.zeros((len(points) + 1, points.shape[1]))
    for splits, deltas, root_value in forest:
        node_indices = predict_leaves(points, splits).astype(np.intp)
        for (feature, _), level_deltas in zip(reversed(splits), deltas, strict=True):
            contributions[feature] += level_deltas.take(node_indices)
            node_indices >>= 1
        contributions[-1] += root_value
    return contributions
