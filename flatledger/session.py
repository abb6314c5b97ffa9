"""SparkSession setup for the CLI, and configuration for S3-compatible object stores."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up its checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_object_store_config(env: Mapping[str, str]) -> dict[str, str]:
    """Build the Spark config for `s3a://` paths from `AWS_ENDPOINT_URL` and `AWS_REGION`.

    Credentials are deliberately omitted: the connector reads `AWS_ACCESS_KEY_ID` and `AWS_SECRET_ACCESS_KEY`
    directly, which keeps them out of the Spark configuration and the event log.
    """
    config = {}
    if endpoint := env.get("AWS_ENDPOINT_URL"):
        config["endpoint"] = endpoint
        config["path.style.access"] = "true"
        config["connection.ssl.enabled"] = (
            "false" if endpoint.startswith("http://") else "true"
        )
    if region := env.get("AWS_REGION"):
        config["endpoint.region"] = region
    return {f"spark.hadoop.fs.s3a.{key}": value for key, value in config.items()}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. If `master` is omitted, spark-submit sets it."""
    config = {
        **DEFAULT_SPARK_CONFIG,
        **get_object_store_config(os.environ),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("flatledger").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()
