import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from flatledger.llm import qgram_search, queries
from flatledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from flatledger.llm.line_dedup import drop_duplicate_lines
from flatledger.llm.qgram_search import MatchConfig, QGramIndex
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def plain(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def compute_substring_edit_distance(window, text):
    """Return the minimum edit distance between the window and any substring of the text, using the full DP matrix."""
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in window:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def extract_ngrams(item):
    words = item.split()
    return [" ".join(words[start : start + 8]) for start in range(len(words) - 7)]


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(("q", "hits_at_once"), [(8, 1 << 18), (3, 500), (5, 40)])
def test_qgram_search_matches_brute_force(monkeypatch, q, hits_at_once):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr(qgram_search, "_PROMISING_AT_ONCE", hits_at_once)
    rng = Random(q)
    config = MatchConfig(window=50, stride=20, q=q)
    items = [generate_text(rng, count) for count in (1, 4, 6, 9, 14, 20)] + ["ab" * 30]

    def add_typos(text):
        rate = rng.choice([0, 0.03, 0.08, 0.12, 0.2])
        return "".join(
            rng.choice(["", "x", f"y{char}"]) if rng.random() < rate else char
            for char in text
        )

    def generate_padding():
        return generate_text(rng, rng.choice([0, 8]))

    texts = [
        generate_padding() + add_typos(item)[rng.randrange(4) :] + generate_padding()
        for item in items * 14
    ]
    expected = []
    for text in map(plain, texts):
        expected.append([])
        for item_index, item in enumerate(plain(item).rstrip() for item in items):
            windows = [
                item[start : start + 50] for start in range(0, len(item) - 50, 20)
            ] + [item[-50:]]
            ngrams = [ngram for ngram in extract_ngrams(item) if 20 <= len(ngram) < 50]
            edit_limits = [config.max_edits(len(window)) for window in windows]
            edit_limits += [config.max_run_edits(len(ngram)) for ngram in ngrams]
            edits = np.array(
                [
                    compute_substring_edit_distance(window, text)
                    for window in windows + ngrams
                ]
            )
            if len(item) >= 20 and (is_match := edits <= edit_limits).any():
                expected[-1].append(
                    (item_index, edits[is_match].min(), is_match.mean())
                )
    results = QGramIndex(items, config).search(texts)
    assert [
        [(item, edits, ratio) for item, _, _, edits, ratio in matches]
        for matches in results
    ] == expected
    assert 30 < sum(map(bool, expected)) < 80


@pytest.mark.parametrize("hits_at_once", [1 << 18, 40])
def test_qgram_search_matches_brute_force_for_word_ngrams(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr(qgram_search, "_PROMISING_AT_ONCE", hits_at_once)
    rng, config = Random(3), MatchConfig()
    # The item and the typos in its excerpts are synthetic.
    item = " ".join(word[:5] for word in plain(generate_text(rng, 30)).split())
    edit_limits = {
        ngram: config.max_run_edits(len(ngram)) for ngram in extract_ngrams(item)
    }
    texts = [
        "".join(
            rng.choice(["", "x", f"y{char}"]) if rng.random() < rate else char
            for char in ngram
        )
        for rate in (0, 0.06, 0.12)
        for ngram in edit_limits
    ]
    expected = [
        any(
            compute_substring_edit_distance(ngram, plain(text)) <= limit
            for ngram, limit in edit_limits.items()
        )
        for text in texts
    ]
    assert list(map(bool, QGramIndex(["", item], config).search(texts))) == expected
    assert all(expected[: len(edit_limits)]) and len(edit_limits) < sum(expected) < len(
        texts
    )


def test_finds_edited_window_at_any_offset():
    # The typos are synthetic. The item has no spaces, so a word n-gram match cannot mask a missed window.
    item = plain(generate_text(Random(6), 40)).replace(" ", "")
    excerpts = [item[start : start + 80] for start in range(len(item) - 79)]
    texts = [
        "".join("x" if index % 10 == 5 else char for index, char in enumerate(text))
        for text in excerpts
    ]
    results = QGramIndex([item], MatchConfig()).search(texts)
    assert [[edits for _, _, _, edits, _ in matches] for matches in results] == [
        [8]
    ] * len(texts)


def test_overlapping_window_match_ratio_equals_brute_force():
    # The typos are synthetic.
    rng = Random(7)
    item = plain(generate_text(rng, 20)).replace(" ", "")
    windows = [item[start : start + 80] for start in range(len(item) - 79)]
    texts = [
        "".join(
            rng.choice(["", "x", f"y{char}"]) if rng.random() < rate else char
            for char in item
        )
        for rate in (0.01, 0.08, 0.1, 0.12) * 4
    ]
    expected = [
        np.mean(
            [compute_substring_edit_distance(window, text) <= 8 for window in windows]
        )
        for text in texts
    ]
    assert [
        matches[0][-1] if matches else 0
        for matches in QGramIndex([item], MatchConfig()).search(texts)
    ] == expected
    assert any(0 < ratio < 1 for ratio in expected)


def test_drops_only_contaminated_documents_after_line_deduplication(spark):
    # The benchmark item is synthetic.
    first_line = "Which of the two old mills was built first?"
    last_line = "Say why."
    phrase = "internationally recognised environmental protection standards"
    rng = Random(4)
    item = f"{first_line}\nBoth were rebuilt under {phrase} after the great flood took their wheels.\n{last_line}"
    passages = [item, item, phrase, "Which of the two old", ""]
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}")
        for doc_id, passage in enumerate(passages)
    ]
    docs_df = drop_duplicate_lines(make_documents_df(spark, rows))
    assert f"{first_line}\n{last_line}" in docs_df.where("doc_id = 1").first().text
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, item)]))
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4]


def test_benchmark_leaks_match_substring_search_on_sample_data(spark, sample_folder):
    items = [
        (item_id, plain(text).rstrip())
        for item_id, text in read_sample_rows(
            sample_folder, "benchmark", "item_id", "text"
        )
    ]
    texts = [
        (doc_id, plain(text))
        for doc_id, text in read_sample_rows(
            sample_folder, "documents", "doc_id", "text"
        )
    ]
    rows = queries.benchmark_leaks(spark, sample_folder).collect()
    actual = {row.doc_id: [leak.item_id for leak in row.leaks] for row in rows}
    assert actual == {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts
    }
    assert all(row.contaminated == bool(row.leaks) for row in rows) and any(
        actual.values()
    )


def test_handles_edge_case_inputs_and_multiple_blocks(spark):
    first_item = generate_text(Random(1), 40)
    second_item = generate_text(Random(2), 40)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (3, None),
            (4, ""),
            (5, "ka"),
        ],
    )
    reformatted_item = first_item.upper().replace(" ", " | ")
    contaminated_rows = [
        (30, f"😀 ... {reformatted_item}"),
        (None, second_item[:150]),
        (5, "x" * 600_000 + first_item),
    ]
    docs_df = make_documents_df(
        spark,
        make_edge_case_rows() + contaminated_rows + [(31, first_item[:50])],
        clashing=True,
    )

    marked_rows = mark_contaminated(docs_df, benchmark_df).collect()
    assert len(marked_rows) == docs_df.count()
    assert {row[:2] for row in marked_rows if row.contaminated} == set(
        contaminated_rows
    )
    assert [row.leaks for row in marked_rows if row.doc_id == 30] == [
        [(1, 6, 5 + len(reformatted_item), 0, 1.0)]
    ]
    assert Counter(
        find_leaks(docs_df, benchmark_df, block_chars=100).collect()
    ) == Counter(find_leaks(docs_df, benchmark_df).collect())
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [*make_edge_case_rows(), (31, first_item[:50])]
    )


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(Random(1), 40))])
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 1
    assert (
        mark_contaminated(
            docs_df.limit(0), docs_df.withColumnRenamed("doc_id", "item_id")
        ).collect()
        == []
    )
