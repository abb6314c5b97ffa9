import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from flatledger.llm import pivot_join, queries
from flatledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_sample_rows


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if (left ^ right).bit_count() <= radius
    ]


def compute_reference_groups(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    id_
                    for id_, other in doc_fingerprints
                    if other in groups[fingerprint] and id_ is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.mark.parametrize(
    ("radius", "tile_rows", "usual_rows"), [(4, 2048, 128), (4, 16, 128), (2, 64, 1e-7)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, radius, tile_rows, usual_rows
):
    monkeypatch.setattr(pivot_join, "_USUAL_BUCKET_ROWS", usual_rows)
    rng = Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(900):
        base = fingerprints[0] if rng.random() < 0.4 else rng.choice(fingerprints)
        fingerprints.append(
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1)))
        )
    fingerprints = sorted(set(fingerprints))
    input_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in pivot_join.find_hamming_edges(input_df, radius, tile_rows).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_pivot_filter_prunes_unrelated_fingerprints():
    fingerprints = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    assert (
        sum(
            len(left)
            for left, _ in pivot_join.pivot_filter_pairs(
                np.zeros(2000), fingerprints, 4
            )
        )
        < 5
    )


def test_sample_documents_match_brute_force(spark, sample_folder):
    rows = queries.simhash_groups(spark, sample_folder).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    actual = Counter(
        (doc_id, int(fingerprint, 16), component)
        for doc_id, fingerprint, component in rows
    )
    assert actual == compute_reference_groups(
        read_sample_rows(sample_folder, "documents", "doc_id", "text")
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    rows = make_edge_case_rows() + [
        (20, "One two"),
        (21, "one\tTWO "),
        (22, "É a b c d"),
        (23, "é a b c d"),
        (None, "one two"),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    actual = Counter(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in find_near_duplicate_groups(docs_df).collect()
    )
    assert actual == compute_reference_groups(rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 5, 5, None, -(2**63), 2**63 - 1, 20, 22, 23]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
