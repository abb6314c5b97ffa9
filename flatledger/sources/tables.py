"""Read the five input tables from `<directory>/<name>.parquet` with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatledger import schemas

INPUT_SCHEMAS = {
    "search_pages": schemas.SEARCH_PAGES,
    "raw_lines": schemas.RAW_LINES,
    "raw_listings": schemas.RAW,
    "silver_flats": schemas.SILVER,
    "history_flats": schemas.HISTORY,
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{directory}/{name}.parquet")


def stream_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a table as a stream, whether it is a single file or a directory that receives new files."""
    # The file stream source treats a plain path as a directory, whereas a glob can also match a single file.
    return stream_files(spark, f"{directory}/{name}.{{parquet}}", INPUT_SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files from `path`. `files_per_batch` limits how much is reprocessed after a restart."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
