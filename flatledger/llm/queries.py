"""Queries that run each corpus operator with production settings, given a SparkSession and an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, size

from flatledger.llm import (
    decontamination,
    line_dedup,
    main_text,
    packing,
    pii,
    pii_examples,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
)
from flatledger.llm.pii_patterns import BASE_KINDS
from flatledger.llm.tokenizing import Vocabulary
from flatledger.runtime import new_scratch_path, repartition_if_small

VOCABULARY_FILE = "word_bpe_49k.json"
STORED_EOS_ID = 1
PACKED_EOS_ID = 2

# Hold out a third of the documents for evaluation. No model is trained on their labels.
HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").where(f"NOT {HOLDOUT_PREDICATE}")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    texts = main_text.extract_main_text(
        repartition_if_small(read_corpus_table(spark, sf_dir, "pages"))
    )
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write bit-packed token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, Vocabulary.load(VOCABULARY_FILE), STORED_EOS_ID
    )
    tokens = token_files.read_token_files(spark, output_dir)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the attention classifier on the quality labels and score every document."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = quality_classifier.fit_quality_model(
        docs, read_training_labels(spark, sf_dir)
    )
    return quality_classifier.score_quality(
        repartition_if_small(docs), model
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "n_passages",
        "top_passage",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the position of each document piece."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    return packing.pack_documents(
        _read_documents(spark, sf_dir), vocabulary, PACKED_EOS_ID
    ).drop("ids")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark passages and list the matches."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = decontamination.mark_contaminated(
        _read_documents(spark, sf_dir), benchmark
    )
    return flagged.selectExpr(
        "doc_id", "contaminated", "bigint(size(leaks)) AS n_leaks", "leaks"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PII spans to redact in each document, with counts and a digest of the strict pattern matches."""
    docs = _read_documents(spark, sf_dir)
    detections = pii.detect_pii(
        docs, pii.fit_span_model(pii_examples.generate_synthetic_examples(docs))
    )

    def format_spans(spans: str) -> Column:
        return expr(
            f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"
        )

    return detections.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        sha2(format_spans("filter(spans, s -> s.base)"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a decision list from the quality labels and apply it, after the base rules, to every document."""
    docs = _read_documents(spark, sf_dir)
    rules = quality_rules.fit_quality_rules(docs, read_training_labels(spark, sf_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality_rules.apply_quality_rules(docs, rules)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "broken_rule")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document, and report a match for each removed line."""
    cleaned = line_dedup.remove_duplicate_lines(_read_documents(spark, sf_dir))
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, sf_dir, "documents"))
