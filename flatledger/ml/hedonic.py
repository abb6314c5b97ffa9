"""Estimate within-district effects of size, floor, legal status and metro travel time on price per square metre."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatledger import schemas
from flatledger.ml.features import PLACES, TARGET
from flatledger.runtime import create_small_df

TERMS = {
    "log_area": "ln(area)",
    "log_metro": "ln(1 + metro_min)",
    "rooms_count": "rooms_count",
    "rel_floor": "rel_floor",
    "is_apartament": "is_apartament",
    "is_studio": "is_studio",
    "is_first_floor": "is_first_floor",
    "is_last_floor": "is_last_floor",
    "is_high_rise": "is_high_rise",
}
_COEFFICIENTS_SCHEMA = schemas.schema(
    term=schemas.STRING,
    coefficient=schemas.DOUBLE,
    effect_percent=schemas.DOUBLE,
    rows_used=schemas.LONG,
)


def fit_hedonic_regression(
    training_df: DataFrame, l2_penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of log price per square metre on `TERMS`, with district fixed effects.

    Demeaning within each district eliminates the fixed effects. This takes a single pass to aggregate sums
    and cross products, and leaves a system of nine equations regardless of the data size.
    """
    variables = [*TERMS.values(), f"ln({TARGET})"]
    indices = range(len(variables))
    pairs = list(combinations_with_replacement(indices, 2))
    district_sums_df = (
        training_df.where(f"{TARGET} > 0 AND metro_min >= 0 AND rel_floor IS NOT NULL")
        .selectExpr(
            *PLACES,
            *(f"double({variable}) AS x{i}" for i, variable in enumerate(variables)),
        )
        .groupBy(*PLACES)
        .agg(
            expr("count(*) AS flats"),
            *(expr(f"sum(x{i}) AS sum{i}") for i in indices),
            *(expr(f"sum(x{i} * x{j}) AS sum{i}_{j}") for i, j in pairs),
        )
    )
    centred_exprs = [f"sum(sum{i}_{j} - sum{i} * sum{j} / flats)" for i, j in pairs]
    rows_used, *cross_products = district_sums_df.selectExpr(
        "sum(flats)", *centred_exprs
    ).first()
    if not rows_used:
        return create_small_df(training_df.sparkSession, [], _COEFFICIENTS_SCHEMA)

    scatter = np.zeros((len(variables), len(variables)))
    for (i, j), product in zip(pairs, cross_products, strict=True):
        scatter[i, j] = scatter[j, i] = product
    coefficients = np.linalg.solve(
        scatter[:-1, :-1] + l2_penalty * np.eye(len(TERMS)), scatter[:-1, -1]
    )
    rows = [
        (term, value, 100 * np.expm1(value), rows_used)
        for term, value in zip(TERMS, coefficients, strict=True)
    ]
    return create_small_df(training_df.sparkSession, rows, _COEFFICIENTS_SCHEMA)
