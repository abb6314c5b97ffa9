import re
from collections import Counter

import numpy as np

from flatledger.llm import queries
from flatledger.llm.quality_rules import apply_quality_rules, fit_quality_rules
from flatledger.llm.rule_learning import Condition, Rule, learn_rules
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_sample_rows,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_statistics(doc_id, text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_recovers_known_decision_list_from_noisy_labels():
    rng = np.random.default_rng(1)

    def generate_dataset():
        features = dict(zip("abcd", rng.random((4, 4000)), strict=True))
        return features, (features["a"] > 0.9) | (
            (features["b"] <= 0.3) & (features["c"] > 0.6)
        )

    train_set, is_bad = generate_dataset()
    rules = learn_rules(train_set, is_bad ^ (rng.random(4000) < 0.04))
    test_set, expected = generate_dataset()
    rejected = np.any(
        [
            np.all([cond.holds(test_set) for cond in rule.conditions], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert np.mean(rejected == expected) > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 8


def test_identical_examples_with_conflicting_labels_yield_no_rules():
    assert learn_rules({"a": np.ones(30)}, np.arange(30) % 2 == 0) == []


def test_sample_documents_have_exact_statistics_and_high_per_class_recall(
    spark, sample_folder
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_rule_verdicts(spark, sample_folder).collect()
    }
    texts = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    assert sorted(row[:7] for row in rows_by_id.values()) == sorted(
        compute_reference_statistics(*row) for row in texts
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    train_ids = {
        doc_id
        for doc_id, *_ in queries.read_training_labels(spark, sample_folder).collect()
    }
    labels = [
        row
        for row in read_sample_rows(sample_folder, "labels", "doc_id", "quality")
        if row[0] not in train_ids
    ]
    for target in (0, 1):
        test_rows = [
            rows_by_id[doc_id]
            for doc_id, label in labels
            if label == target and not rows_by_id[doc_id].base_failed
        ]
        assert np.mean([row.kept == target for row in test_rows]) > 0.9


def test_statistics_match_reference_for_edge_case_rows(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\nx\n \n \nx \nx",
        "#*$%&|<>!",
        "a " * 50_000,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 20))
    result_df = apply_quality_rules(
        make_documents_df(spark, rows, clashing=True), []
    ).select(*BASE_COLUMNS)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        compute_reference_statistics(*row) for row in rows
    )


def test_reports_first_violated_rule_without_udfs_or_shuffle(spark):
    high_uppercase_ratio = Condition("capital_share", True, 0.2)
    rules = [
        Rule((high_uppercase_ratio, Condition("symbol_share", False, 0.1))),
        Rule((high_uppercase_ratio,)),
    ]
    text = " ".join(f"word{i}" for i in range(60))
    docs_df = make_documents_df(
        spark,
        [
            (1, text),
            (2, text.upper()),
            (3, text.upper().replace(" ", "## ")),
            (4, "SHORT"),
        ],
    )
    result_df = apply_quality_rules(docs_df, rules)
    assert [
        (row.kept, row.broken_rule) for row in result_df.orderBy("doc_id").collect()
    ] == [
        (True, None),
        (False, "capital_share > 0.2 AND symbol_share <= 0.1"),
        (False, "capital_share > 0.2"),
        (False, "n_words < 50"),
    ]
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(result_df.where("kept"))
    )


def test_handles_edge_case_labels_and_empty_tables(spark):
    labels_df = spark.createDataFrame(
        [(5, 1), (5, 1), (4, None), (None, 0), (1, 0)], "doc_id long, quality int"
    )
    assert (
        fit_quality_rules(
            make_documents_df(spark, make_edge_case_rows(), clashing=True), labels_df
        )
        == []
    )
    assert fit_quality_rules(make_documents_df(spark, []), labels_df.limit(0)) == []
    assert apply_quality_rules(make_documents_df(spark, []), []).collect() == []
