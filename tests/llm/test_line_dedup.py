import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from flatledger.llm import line_dedup, queries
from flatledger.llm.line_dedup import drop_duplicate_lines, remove_duplicate_lines
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_sample_rows,
    words,
)


def check_against_all_pairs(result, rows, threshold):
    """Assert that exactly the lines with an earlier Jaccard match are removed, and each references a valid match."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    lines = {
        (doc_id, line_no): line
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate(text.split("\n"))
    }
    word_sets = {
        key: frozenset(re.findall(r"[^\x20\x09-\x0D]+", line))
        for key, line in lines.items()
    }

    def is_similar(left, right):
        return (
            0 < (overlap := len(left & right))
            and overlap * denominator >= (len(left) + len(right) - overlap) * numerator
        )

    seen_by_size, duplicates = {}, set()
    for key, word_set in word_sets.items():
        sizes = range(
            len(word_set) * numerator // denominator,
            len(word_set) * denominator // numerator + 1,
        )
        if any(
            is_similar(word_set, candidate)
            for size in sizes
            for candidate in seen_by_size.get(size, ())
        ):
            duplicates.add(key)
        seen_by_size.setdefault(len(word_set), set()).add(word_set)

    matches = {
        (row.doc_id, line[0]): line[1:] for row in result for line in row.removed_lines
    }
    assert matches.keys() == duplicates != set()
    assert all(
        match < key and is_similar(word_sets[key], word_sets[match])
        for key, match in matches.items()
    )
    assert sorted((row.doc_id, row.text) for row in result) == [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in duplicates
            ),
        )
        for doc_id, text in sorted(rows)
    ]


@pytest.mark.parametrize(("threshold", "counters"), [(0.8, 4096), (0.8, 7), (0.55, 64)])
def test_edited_lines_match_brute_force(spark, threshold, counters):
    rng = Random(counters)
    word_pool = words(rng, 150)
    lines = [
        rng.sample(word_pool, size)
        for size in (0, 1, 2, 4, 5, 8, 9, 10, 15, 20, 40, 140)
    ]
    while len(lines) < 900:
        base_words = [word for word in rng.choice(lines) if rng.random() > 0.12]
        lines.append(
            base_words + rng.sample(word_pool, rng.randrange(2 + len(base_words) // 4))
        )
    rng.shuffle(lines)
    texts = [
        rng.choice([" ", "  ", "\t"]).join(line) + rng.choice(["", "\r"])
        for line in lines
    ]
    rows = [(doc_id, "\n".join(texts[doc_id::200])) for doc_id in range(200)]
    result_df = remove_duplicate_lines(
        make_documents_df(spark, rows), threshold, counters
    )
    check_against_all_pairs(result_df.collect(), rows, threshold)


@pytest.mark.parametrize("threshold", [0.8, 0.2])
def test_finds_matches_at_threshold_across_size_bands_and_whitespace(spark, threshold):
    rng, rows = Random(3), []
    for size in range(5, 300, 5):
        for n_missing in (0, 1):
            superset = [f"{size}-{n_missing}-{i}" for i in range(size)]
            subset = rng.sample(superset, round(size * threshold) - n_missing)
            for line in rng.sample([superset, subset], 2):
                rows.append((len(rows), rng.choice(" \t\v\f\r").join(line)))
    result_df = remove_duplicate_lines(
        make_documents_df(spark, rows), threshold, counters=4096
    )
    check_against_all_pairs(result_df.collect(), rows, threshold)


def test_sample_documents_match_brute_force(spark, sample_folder):
    small_sample_dir = sample_folder.replace("sf0.01", "sf0.001")
    result = queries.texts_without_repeated_lines(spark, small_sample_dir).collect()
    check_against_all_pairs(
        result, read_sample_rows(small_sample_dir, "documents", "doc_id", "text"), 0.8
    )


def test_large_duplicate_cluster_avoids_all_pairs_comparison_and_python_udfs(
    spark, monkeypatch
):
    base_words = words(Random(1), 60)
    calls = []
    original_stored = line_dedup.stored

    def spy_stored(df):
        calls.append((df, original_stored(df)))
        return calls[-1][1]

    monkeypatch.setattr(line_dedup, "stored", spy_stored)
    rows = [
        (n, " ".join([*base_words[: n % 60], f"edit{n}", *base_words[n % 60 + 1 :]]))
        for n in range(3000)
    ]
    assert (
        drop_duplicate_lines(make_documents_df(spark, rows), counters=1 << 16).collect()
        == rows[:1]
    )
    assert sum(
        stored_df.count()
        for _, stored_df in calls
        if stored_df.columns == ["one", "other"]
    ) < 10 * len(rows)
    assert not any(
        re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(input_df))
        for input_df, _ in calls
    )


def test_preserves_columns_and_blank_lines_for_edge_case_rows(spark):
    extra_rows = [
        (7, "one two\n\n \none two\nthree"),
        (7, "four"),
        (8, "two one\n\n"),
        (None, "five"),
        (9, "five\nsix"),
    ]
    rows = (
        [row for row in make_edge_case_rows() if row[0] != 4]
        + extra_rows
        + [(10, " ".join(map(str, range(30_000))))]
    )
    docs_df = make_documents_df(
        spark, [*rows, (11, " ".join(map(str, range(100, 30_100))))], clashing=True
    )
    deduped_df = drop_duplicate_lines(docs_df, counters=4096)
    changes = {
        extra_rows[0]: [(7, "one two\n\n \nthree")],
        extra_rows[2]: [],
        extra_rows[4]: [(9, "six")],
    }
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        expected for row in rows for expected in changes.get(row, [row])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_lines(make_documents_df(spark, []), counters=16).collect()
        == []
    )
