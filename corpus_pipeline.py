"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the directory of input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flatledger.llm import (
    decontamination,
    line_dedup,
    packing,
    quality_classifier,
    simhash,
)
from flatledger.llm.frames import stored
from flatledger.llm.queries import (
    PACKED_EOS_ID,
    VOCABULARY_FILE,
    read_corpus_table,
    read_training_labels,
)
from flatledger.llm.tokenizing import Vocabulary
from flatledger.runtime import repartition_if_small


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the attention classifier. If there are no labels, all documents are kept."""
    model = quality_classifier.fit_quality_model(
        docs, read_training_labels(spark, sf_dir)
    )
    return quality_classifier.filter_by_quality_score(repartition_if_small(docs), model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that lose all their lines and recompute `n_chars`."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    length_cols = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return deduped_df.withColumns(length_cols)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each chunk's bit-packed token ids and position."""
    return packing.pack_documents(docs, Vocabulary.load(VOCABULARY_FILE), PACKED_EOS_ID)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each output as Parquet in the shared directory for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
