"""Read JSON Lines files as plain text, so that a malformed line can be reported without failing the whole file."""

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the lines of all files under `directory`. `line_id` is unique only within this read."""
    lines = spark.read.option("recursiveFileLookup", "true").text(
        directory, lineSep="\n"
    )
    return lines.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_path",
        "value AS line_text",
    )
