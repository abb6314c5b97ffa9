import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import attrgetter

import numpy as np
import pytest

from flatledger.llm import queries
from flatledger.llm.cutting_stock import plan_bins, solve_relaxation
from flatledger.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_sample_rows


def check_packed_segments(segments, rows, tokenize, seq_length):
    """Assert each token is in one segment, with contiguous offsets and sequence IDs. Return the padding ratio."""
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 2], "<u4")
        chunks = (
            (start, ids[start : start + seq_length])
            for start in range(0, len(ids), seq_length)
        )
        expected.update(
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        )
    assert Counter(segment[:5] for segment in segments) == expected
    sorted_segments = sorted(segments, key=attrgetter("sequence_id", "offset"))
    token_counts = []
    for sequence_id, group in groupby(sorted_segments, attrgetter("sequence_id")):
        offsets, lengths = zip(
            *((segment.offset, segment.length) for segment in group), strict=True
        )
        assert sequence_id == len(token_counts)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        token_counts.append(sum(lengths))
    assert max(token_counts) <= seq_length
    return 1 - sum(token_counts) / len(token_counts) / seq_length


def test_lp_relaxation_reaches_known_optimum():
    # Cutting stock example from Chvátal's Linear Programming: the optimum is 452.25 rolls of width 100.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, bin_counts = solve_relaxation(sizes, demand, 100, gap=0)
    assert bin_counts.sum() == pytest.approx(452.25)
    assert bin_counts @ patterns == pytest.approx(demand)


def test_bin_plan_beats_first_fit_decreasing_worst_case():
    plan = plan_bins(
        np.array([23, 26, 27, 51]), np.array([12_000, 6000, 6000, 6000]), 100
    )
    assert sum(n_bins for _, n_bins in plan) == 9000


@pytest.mark.parametrize("seed", range(12))
def test_bin_plan_meets_demand_exactly(seed):
    rng = np.random.default_rng(seed)
    sizes = np.unique(rng.integers(1, 65, size=rng.integers(1, 60)))
    demand = rng.integers(1, 10 ** (seed + 1), size=len(sizes))
    plan = plan_bins(sizes, demand, 64)
    assert sum(pattern * n_bins for pattern, n_bins in plan).tolist() == demand.tolist()
    assert max(pattern @ sizes for pattern, _ in plan) <= 64
    assert (
        sum(n_bins for _, n_bins in plan)
        <= solve_relaxation(sizes, demand, 64, gap=0)[1].sum() * 1.001 + 3
    )


def test_sample_documents_have_low_padding_ratio(spark, sample_folder, ids_of):
    segments = queries.packed_pieces(spark, sample_folder).collect()
    assert (
        check_packed_segments(
            segments,
            read_sample_rows(sample_folder, "documents", "doc_id", "text"),
            ids_of,
            4096,
        )
        < 0.01
    )


def test_packing_is_partition_independent_with_edge_cases_and_skewed_lengths(
    spark, vocabulary, ids_of
):
    rows = (
        make_edge_case_rows()
        + [(100 + i, "the same five words here") for i in range(2000)]
        + [(6, "a " * 63)]
    )
    docs_df = make_documents_df(spark, rows, clashing=True)
    packed_df = pack_documents(docs_df, vocabulary, 2, sequence_length=64)
    segments = packed_df.collect()
    assert check_packed_segments(segments, rows, ids_of, 64) < 0.02
    assert Counter(
        pack_documents(
            docs_df.repartition(3), vocabulary, 2, sequence_length=64
        ).collect()
    ) == Counter(segments)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, vocabulary.bits(2), 0, 64).collect()
    }
    for segment in segments:
        ids = sequences[segment.sequence_id].ids[
            segment.offset : segment.offset + segment.length
        ]
        assert zlib.crc32(np.array(ids, "<u4")) == segment.ids_crc32
    for row in sequences.values():
        assert len(row.ids) == (
            sum(row.lengths) if sum(row.lengths).bit_count() == 1 else 64
        )


def test_empty_input_returns_no_segments(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary, 2).collect() == []
