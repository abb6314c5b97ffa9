"""Detect feature drift between the training set and the current listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatledger import schemas
from flatledger.ml import features
from flatledger.runtime import create_small_df

# Bin width for each monitored column; None bins by exact value.
BIN_WIDTHS = {
    "okrug": None,
    "district": None,
    "rooms_count": None,
    "is_apartament": None,
    "is_high_rise": None,
    "area": 10,
    "metro_min": 5,
    features.TARGET: 50_000,
}
MAX_PSI = 0.2


def compute_feature_drift(training_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Compute each monitored column's population stability index (PSI) between the training set and a snapshot.

    Both distributions get a pseudocount of 0.5 per observed bin, so PSI stays finite when one of them lacks a bin.
    """
    current_df = features.with_features(snapshot_df.where(features.HAS_FEATURES))
    combined_df = training_df.selectExpr(*BIN_WIDTHS, "false AS is_new").union(
        current_df.selectExpr(*BIN_WIDTHS, "true")
    )
    stack_args = ", ".join(
        f"'{name}', string({f'floor({name} / {width})' if width else name})"
        for name, width in BIN_WIDTHS.items()
    )
    share_exprs = [
        f"({sample} + 0.5D) / sum({sample} + 0.5D) OVER (PARTITION BY feature) AS {sample}_share"
        for sample in ("old", "new")
    ]
    psi_df = (
        combined_df.selectExpr(
            f"stack({len(BIN_WIDTHS)}, {stack_args}) AS (feature, bin)", "is_new"
        )
        .groupBy("feature", "bin")
        .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
        .selectExpr("*", *share_exprs)
        .groupBy("feature")
        .agg(
            expr("sum(old) AS old_rows"),
            expr("sum(new) AS new_rows"),
            expr("count(*) AS bins"),
            expr("sum((new_share - old_share) * ln(new_share / old_share)) AS psi"),
        )
    )
    monitored_df = create_small_df(
        training_df.sparkSession,
        [[name] for name in BIN_WIDTHS],
        schemas.schema(feature=schemas.STRING),
    )
    return (
        monitored_df.join(psi_df, "feature", "left")
        .fillna(0)
        .withColumn("drifted", expr(f"psi > {MAX_PSI}D"))
    )
