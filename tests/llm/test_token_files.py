import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flatledger.llm import queries, tokenizing
from flatledger.llm.bit_packing import ShardReader, ShardWriter, pack_ids, unpack_ids
from flatledger.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from flatledger.llm.tokenizing import Vocabulary
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_sample_rows


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_uses_exact_width_and_round_trips(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(
            2**bits, size=count, dtype=np.uint32
        )
        packed_int = sum(
            token_id << i * bits for i, token_id in enumerate(ids.tolist())
        )
        assert pack_ids(ids, bits) == packed_int.to_bytes(
            (count * bits + 7) // 8, "little"
        )
        assert unpack_ids(pack_ids(ids, bits), bits, count).tolist() == ids.tolist()


def test_shard_reader_reads_any_range_and_detects_corruption():
    ids = np.arange(100, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 7, 16)
    writer.append(pa.array([None, 8]), np.array([1, 40]), ids[:41])
    writer.append(pa.array([9]), np.array([59]), ids[41:])
    writer.finish()
    data = sink.getvalue().to_pybytes()
    shard = ShardReader(pa.BufferReader(data))
    assert shard.doc_ids.to_pylist() == [None, 8, 9]
    assert shard.document(1).tolist() == list(range(1, 41))
    assert all(
        shard.ids(start, end).tolist() == list(range(start, end))
        for end in range(101)
        for start in range(end + 1)
    )

    corrupt_shard = ShardReader(pa.BufferReader(b"\xff" + data[1:]))
    assert corrupt_shard.document(2).tolist() == list(range(41, 100))
    with pytest.raises(ValueError, match="block 0"):
        corrupt_shard.document(1)
    with pytest.raises(ValueError, match="not a finished"):
        ShardReader(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_full_text_tokenization(spark, name, word_by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "_PORTION_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 3000)
    rng, vocabulary = Random(1), Vocabulary.load(name)
    fragments = [
        *"abstJZΣİé中1 .,.,'!  \n\t\x0b\x1c\x85 ́̌　😀",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    batches = list(
        vocabulary.encoder(spark, 1)(
            [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
        )
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert vocabulary.word_by_word == word_by_word
    assert np.concatenate([lengths for _, lengths, _ in batches]).tolist() == list(
        map(len, expected)
    )
    assert (
        np.concatenate([ids for _, _, ids in batches]).tolist()
        == np.concatenate(expected).tolist()
    )


def test_round_trips_edge_case_rows_and_ignores_orphan_files(
    spark, tmp_path, vocabulary, ids_of
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_documents_df(spark, make_edge_case_rows(), clashing=True),
        output_dir,
        vocabulary,
        1,
        block_ids=64,
    )
    (tmp_path / "token files" / "shards" / "0000000-00000-lost.tokens").write_bytes(
        b"left by a lost task"
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (doc_id, *ids_of(text), 1) for doc_id, text in make_edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        2**63 - 1,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), output_dir, vocabulary, 1)


def test_rolls_over_to_new_shard_when_full(spark, tmp_path, vocabulary):
    docs_df = spark.range(6).selectExpr(
        "7L AS doc_id", "repeat('word ', 400000) AS text"
    )
    write_token_files(docs_df, str(tmp_path), vocabulary, 1, shard_ids=1000)
    assert read_manifest(spark, str(tmp_path)).count() == 3
    offsets = read_token_files(spark, str(tmp_path)).select("start").collect()
    assert sorted(offsets) == [(i * 400_001,) for i in range(6)]


def test_empty_input_writes_no_shards(spark, tmp_path, vocabulary):
    write_token_files(make_documents_df(spark, []), str(tmp_path), vocabulary, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_documents_are_stored_in_order(spark, sample_folder, ids_of):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_folder, "documents", "doc_id", "text")
    ):
        ids = np.array([*ids_of(text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.stored_token_ids(spark, sample_folder).collect()) == expected
