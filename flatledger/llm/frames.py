"""Shared DataFrame helpers for the corpus operators: materializing, sampling and joining results to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode_outer,
    lit,
    struct,
    transform,
    xxhash64,
)

from flatledger.runtime import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch directory, so the result survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning. The upstream shuffle files are no longer needed
    after the write, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Hashes and texts have high cardinality, so Parquet would build dictionaries only to discard them.
        rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(rows.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> Column:
    """Return the (`doc_id`, `text_hash`) struct that identifies a document row. Keys sort by `doc_id`, nulls first."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct is wrapped in a generator because the optimizer would inline a plain projection into every
    filter that references it.
    """
    name = unique_column_name(rows, "_record")
    rows = rows.withColumn(name, explode_outer(array(struct_col)))
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `results`, whose `key` column holds the row key. Semi and anti joins add no columns."""
    join_key = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    fields = [name for name in results.columns if name != "key" and how == "left"]
    lookup = results.select(
        col("key").alias(join_key),
        *([struct(*fields).alias(result_col)] if fields else [])
    )
    joined = docs.withColumn(join_key, row_key()).join(lookup, join_key, how)
    return joined.withColumns({name: col(result_col)[name] for name in fields}).drop(
        join_key, result_col
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled documents, returning the sampling hash `lot`, `text` and a 0/1 `label`.

    Sampling is deterministic and depends only on `doc_id`. Null labels are excluded; conflicting labels resolve to 0.
    """
    valid = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    candidates = valid.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "lot", xxhash64("doc_id")
    )
    sampled = candidates.orderBy("lot", "doc_id").limit(max_documents)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(broadcast(sampled), "doc_id").select("lot", "text", "label")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, even if `body` references it inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]
