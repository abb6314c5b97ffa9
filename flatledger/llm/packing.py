"""Pack documents into training sequences with little padding, splitting only those longer than a sequence.

A cutting-stock solver builds a plan from the histogram of piece lengths. Each pattern becomes a range of
sequences with fixed-length slots, and the n-th piece of a given length is assigned to the n-th matching slot.
Only the histogram and the plan are held on the driver, and both are bounded by the sequence length.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from flatledger import schemas
from flatledger.llm.batches import (
    rows_to_batches,
    concat_ranges,
    batches_to_rows,
    lengths_to_offsets,
)
from flatledger.llm.bit_packing import pack_ids, unpack_ids
from flatledger.llm.cutting_stock import plan_bins
from flatledger.llm.frames import stored, text_or_empty
from flatledger.llm.tokenizing import Vocabulary
from flatledger.runtime import create_small_df

_MAX_RANKING_GROUPS = 100_000

_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "length", "ids_crc32", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "lengths": pa.list_(pa.int32()),
        "ids": pa.list_(pa.int32()),
    }
)
_GROUPS_SCHEMA = schemas.schema(size=schemas.LONG, groups=schemas.LONG)
_SLOTS_SCHEMA = schemas.schema(
    size=schemas.LONG,
    first_rank=schemas.LONG,
    end_rank=schemas.LONG,
    first_sequence=schemas.LONG,
    each=schemas.LONG,
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 4096,
    size_classes: int = 512,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence. Every token is in exactly one piece.

    Each row has `doc_id`; `start` and `length` within the document's `doc_tokens` token ids, which end with
    `end_id`; `sequence_id` and `offset`, both contiguous from 0; the bit-packed `ids`; and `ids_crc32`, the
    checksum of the ids as little-endian uint32. Null or empty text yields only `end_id`. Every input row is
    packed regardless of its doc id, and other columns are dropped. The plan is deterministic.

    For planning, lengths are rounded up to one of `size_classes` sizes, wasting about half a class per piece.
    """
    spark = docs.sparkSession
    step = -(-sequence_length // size_classes)
    capacity = sequence_length // step
    pieces = stored(_split_documents(docs, vocabulary, end_id, sequence_length))
    sized_pieces = pieces.withColumn(
        "size", expr(f"least((length + {step - 1}) div {step}, {capacity})")
    )
    histogram = dict(sorted(sized_pieces.groupBy("size").count().collect()))
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    return (
        _rank_within_size(sized_pieces, histogram)
        .join(broadcast(_slots(spark, histogram, capacity)), "size")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div each")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, bits: int, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence, with its token `ids` and the piece `lengths` for the attention mask.

    A sequence is padded to `sequence_length` unless its length is a power of two, in which case it fits
    a batch of shorter sequences.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for sequence_id, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            parts = [unpack_ids(ids, bits, length) for _, length, ids in rows]
            ids = np.concatenate(parts).astype(np.int32)
            padding = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
            yield sequence_id, [len(part) for part in parts], np.pad(
                ids, (0, padding), constant_values=pad_id
            )

    sorted_pieces = pieces.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )
    return sorted_pieces.select("sequence_id", "length", "ids").mapInArrow(
        lambda batches: rows_to_batches(assemble(batches), _SEQUENCES_SCHEMA),
        from_arrow_schema(_SEQUENCES_SCHEMA),
    )


def _split_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, sequence_length: int
) -> DataFrame:
    """Tokenize each document and split it into full-length pieces plus any shorter remainder."""
    bits = vocabulary.bits(end_id)
    encode = vocabulary.encoder(docs.sparkSession, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, doc_tokens, ids in encode(batches):
            piece_counts = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts)
                * sequence_length
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
            ends = np.cumsum(lengths)
            checksums = list(
                map(zlib.crc32, np.split(ids.astype("<u4", copy=False), ends[:-1]))
            )
            # Pad each piece to a multiple of eight ids so that all are byte-aligned and can be packed in one call.
            data = pack_ids(np.insert(ids, np.repeat(ends, -lengths % 8), 0), bits)
            byte_ranges = zip(
                lengths_to_offsets((lengths + 7) // 8)[:-1] * bits,
                (lengths * bits + 7) // 8,
                strict=True,
            )
            packed = [data[offset : offset + size] for offset, size in byte_ranges]
            columns = [
                doc_ids.take(doc_indices),
                starts,
                lengths,
                checksums,
                doc_tokens[doc_indices],
                packed,
            ]
            yield pa.record_batch(columns, schema=_PIECES_SCHEMA)

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECES_SCHEMA))


def _rank_within_size(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each size from 0. Frequent sizes are salted into groups that are ranked in parallel."""
    spark = pieces.sparkSession
    target_groups = min(
        8 * int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_RANKING_GROUPS
    )
    total = sum(histogram.values())
    groups_per_size = create_small_df(
        spark,
        [
            (size, -(-count * target_groups // total))
            for size, count in histogram.items()
        ],
        _GROUPS_SCHEMA,
    )
    key_cols = ["doc_id", "start", "doc_tokens", "ids_crc32"]
    salted = pieces.join(broadcast(groups_per_size), "size").withColumn(
        "group", pmod(xxhash64(*key_cols), "groups")
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY size ORDER BY group) - count AS earlier"
    )
    offsets = (
        salted.groupBy("size", "group").count().selectExpr("size", "group", offset_expr)
    )
    row_number = F.row_number().over(
        Window.partitionBy("size", "group").orderBy(*key_cols)
    )
    return salted.join(broadcast(offsets), ["size", "group"]).withColumn(
        "rank", col("earlier") + row_number - 1
    )


def _slots(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return one row per pattern and size, with its rank range, first sequence and slots per sequence (`each`)."""
    sizes, demand = (
        np.array(list(values), np.int64) for values in (histogram, histogram.values())
    )
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in plan_bins(sizes, demand, capacity):
        for size, num_slots in zip(
            sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist(), strict=True
        ):
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + repeats * num_slots,
                    next_sequence_id,
                    num_slots,
                )
            )
            next_rank[size] += repeats * num_slots
        next_sequence_id += repeats
    return create_small_df(spark, rows, _SLOTS_SCHEMA)
