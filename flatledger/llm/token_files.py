"""Read and write a corpus as shards of bit-packed token ids, ordered by `doc_id` and listed in a manifest.

Each task attempt writes its shards under unique file names. Only files listed in the manifest, which Spark
commits at the end, are part of the output, so failed or retried tasks can't corrupt the result.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from flatledger.llm.batches import rows_to_batches, chunk_ranges, batches_to_rows
from flatledger.llm.bit_packing import ShardReader, ShardWriter
from flatledger.llm.frames import text_or_empty
from flatledger.llm.tokenizing import Vocabulary
from flatledger.sources.files import FileSystemClient

_IDS_PER_READ = 1 << 19

_SHARDS_SCHEMA = pa.schema(
    {"file": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()}
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs_df: DataFrame,
    base_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_ids: int = 1 << 27,
    block_ids: int = 4096,
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to a directory with no existing token files.

    A null or empty text is stored as `end_id` alone. Null doc ids sort first. Rows with duplicate ids are all
    stored, ordered by text hash. A shard rolls over after the chunk that brings it to at least `shard_ids` tokens.
    """
    spark = docs_df.sparkSession
    if FileSystemClient(spark, base_dir).exists(f"{base_dir}/manifest/_SUCCESS"):
        raise FileExistsError(f"{base_dir} holds token files already")
    uri = _resolve_shard_uri(spark, base_dir)
    bits = vocabulary.bits(end_id)
    encode = vocabulary.encoder(spark, end_id)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(uri)
        encoded_chunks = encode(batches)
        for shard_index, first_chunk in enumerate(encoded_chunks):
            file_name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}-{uuid.uuid4().hex}.tokens"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                writer = ShardWriter(sink, bits, block_ids)
                for chunk in chain([first_chunk], encoded_chunks):
                    writer.append(*chunk)
                    if writer.n_tokens >= shard_ids:
                        break
                writer.finish()
            yield file_name, writer.n_docs, writer.n_tokens

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    shards_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: rows_to_batches(write_shards(batches), _SHARDS_SCHEMA),
            from_arrow_schema(_SHARDS_SCHEMA),
        )
    )
    # The unpartitioned window is safe because there is only one row per file.
    manifest_df = shards_df.withColumn(
        "start", expr("sum(n_tokens) OVER (ORDER BY file) - n_tokens")
    )
    manifest_df.write.parquet(f"{base_dir}/manifest")


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return each shard's `file` (under `<base_dir>/shards`), `n_docs`, `n_tokens` and global token offset `start`."""
    return spark.read.schema(
        from_arrow_schema(_SHARDS_SCHEMA).add("start", "long")
    ).parquet(f"{base_dir}/manifest")


def read_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens`, and `ids` as little-endian uint32."""
    uri = _resolve_shard_uri(spark, base_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for file_name, shard_offset in batches_to_rows(batches):
            with fs.open_input_file(f"{path}/{file_name}") as source:
                reader = ShardReader(source)
                for start, end in chunk_ranges(np.diff(reader.starts), _IDS_PER_READ):
                    offsets = reader.starts[start : end + 1]
                    ids = reader.ids(offsets[0], offsets[-1])
                    ids_per_doc = [
                        ids[low:high].tobytes()
                        for low, high in pairwise(offsets - offsets[0])
                    ]
                    columns = [
                        reader.doc_ids[start:end],
                        shard_offset + offsets[:-1],
                        np.diff(offsets),
                        ids_per_doc,
                    ]
                    yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA)

    shards_df = read_manifest(spark, base_dir).select("file", "start")
    return shards_df.repartition(max(shards_df.count(), 1)).mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def _resolve_shard_uri(spark: SparkSession, base_dir: str) -> str:
    """Return the shard directory as an Arrow URI, using Spark's default file system if `base_dir` has no scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir}/shards")
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
    return uri.replace("s3a://", "s3://", 1)
