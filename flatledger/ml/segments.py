"""Market segmentation: k-means clustering of active listings by price per square metre, area and building height."""

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from flatledger.runtime import materialize

_LOG = logging.getLogger(__name__)

CLUSTERING_FEATURES = {
    "z_rate": "ln(double(price) / double(area))",
    "z_area": "ln(double(area))",
    "z_height": "double(total_floors)",
}


def assign_market_segments(
    history_df: DataFrame, num_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Return each active listing's standardised features and `segment`. Zero-variance features are set to 0."""
    active_df = history_df.where("is_active AND price > 0 AND area > 0").selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in CLUSTERING_FEATURES.items())
    )
    stats_exprs = [
        f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in CLUSTERING_FEATURES
    ]
    row_count, *feature_stats = active_df.selectExpr("count(*)", *stats_exprs).first()
    if row_count == 0:
        return active_df.withColumn("segment", lit(0))

    standardised_cols = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(CLUSTERING_FEATURES, feature_stats, strict=True)
    }
    features_df = _materialize_for_training(
        active_df.withColumns(standardised_cols), row_count, "id"
    )
    features_df = features_df.withColumn(
        "point", array_to_vector(array(*CLUSTERING_FEATURES))
    )
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= kmeans.getMaxIter():
        _LOG.warning(
            "the segments were still moving after %d passes", model.summary.numIter
        )
    return model.transform(features_df).drop("point")


def _materialize_for_training(
    df: DataFrame, row_count: int, partition_key: str
) -> DataFrame:
    """Repartition, sort and materialize `df` for iterative training.

    Partitioning and row order don't depend on the input layout, which makes seeded runs reproducible. Small
    inputs get few partitions, because every iteration incurs per-task overhead.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(math.ceil(row_count / 5_000), parallelism), math.ceil(row_count / 1_000_000)
    )
    return materialize(
        df.repartition(num_partitions, partition_key).sortWithinPartitions(
            partition_key
        )
    )
