"""Bit-pack token ids at a fixed width of 1 to 32 bits, and read and write token shard files.

Shard layout (all values are little-endian):

    blocks          `block_ids` ids each (the last may be partial), packed least significant bit first
    block offsets   int64 per block, plus the end offset of the last block
    block checksums uint32 per block: the CRC-32 of its bytes
    starts          int64 per document: the offset of its first token, plus the total token count
    doc ids         int64 per document
    null flags      one byte per document, 1 if its doc id is null
    footer          magic, bits, block_ids, number of blocks, number of documents
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from flatledger.llm.batches import lengths_to_offsets

_MAGIC = b"FLTOKEN1"
_FOOTER = "<8sIIQQ"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids below `2 ** bits` into bytes, vectorized over groups of eight ids (exactly `bits` bytes each)."""
    groups = np.zeros(((len(ids) + 7) // 8, 8), np.uint32)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for slot, byte, shift in _bit_layout(bits):
        packed[:, byte] |= (
            groups[:, slot] >> shift if shift >= 0 else groups[:, slot] << -shift
        ).astype(np.uint8)
    return packed.ravel()[: (len(ids) * bits + 7) // 8].tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids as unsigned 32-bit integers."""
    packed = np.zeros(((len(data) + bits - 1) // bits, bits), np.uint8)
    packed.ravel()[: len(data)] = np.frombuffer(data, np.uint8)
    groups = np.zeros((len(packed), 8), "<u4")
    for slot, byte, shift in _bit_layout(bits):
        column = packed[:, byte].astype(np.uint32)
        groups[:, slot] |= column << shift if shift >= 0 else column >> -shift
    return groups.ravel()[:count] & np.uint32((1 << bits) - 1)


def _bit_layout(bits: int) -> list[tuple[int, int, int]]:
    """Return (slot, byte, shift) for every byte spanned by each id in a group of eight.

    `shift` is the bit offset of the byte relative to the start of the id, and may be negative.
    """
    return [
        (slot, byte, 8 * byte - slot * bits)
        for slot in range(8)
        for byte in range(slot * bits // 8, ((slot + 1) * bits + 7) // 8)
    ]


class ShardWriter:
    """Appends documents to a shard, buffering only the index and one partial block in memory."""

    def __init__(self, sink: pa.NativeFile, bits: int, block_ids: int):
        if block_ids <= 0 or block_ids % 8:
            raise ValueError(
                "a block must hold a multiple of 8 ids, so that it ends with a byte"
            )
        self._sink = sink
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.uint32)
        self._doc_ids = []
        self._lengths = []
        self._block_sizes = []
        self._checksums = []
        self.n_docs = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self._lengths.append(lengths)
        self.n_docs += len(lengths)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        aligned_end = len(ids) - len(ids) % self._block_ids
        self._write_blocks(ids[:aligned_end])
        self._waiting = ids[aligned_end:]

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        doc_ids = pa.concat_arrays(self._doc_ids)
        for values, dtype in (
            (lengths_to_offsets(self._block_sizes), "<i8"),
            (self._checksums, "<u4"),
            (lengths_to_offsets(np.concatenate(self._lengths)), "<i8"),
            (doc_ids.fill_null(0).to_numpy(), "<i8"),
            (doc_ids.is_null().to_numpy(zero_copy_only=False), "?"),
        ):
            self._sink.write(np.asarray(values, dtype).tobytes())
        self._sink.write(
            struct.pack(
                _FOOTER,
                _MAGIC,
                self._bits,
                self._block_ids,
                len(self._checksums),
                self.n_docs,
            )
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        data = memoryview(pack_ids(ids, self._bits))
        block_bytes = self._block_ids * self._bits // 8
        for block in (
            data[start : start + block_bytes]
            for start in range(0, len(data), block_bytes)
        ):
            self._block_sizes.append(len(block))
            self._checksums.append(zlib.crc32(block))
        self._sink.write(data)


class ShardReader:
    """Provides random access to a shard, loading the index once and reading blocks on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - _FOOTER_BYTES
        footer = source.read_at(_FOOTER_BYTES, index_end) if index_end >= 0 else b""
        if not footer.startswith(_MAGIC):
            raise ValueError("not a finished token shard")
        _, self.bits, self._block_ids, n_blocks, n_docs = struct.unpack(_FOOTER, footer)
        dtype = np.dtype(
            f"({n_blocks + 1},)<i8, ({n_blocks},)<u4, ({n_docs + 1},)<i8, ({n_docs},)<i8, ({n_docs},)?"
        )
        (index,) = np.frombuffer(
            source.read_at(dtype.itemsize, index_end - dtype.itemsize), dtype
        )
        self._offsets, self._checksums, self.starts, doc_ids, null_mask = index
        self.doc_ids = pa.array(doc_ids.copy(), mask=null_mask.copy())

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the range [start, end). Raise ValueError on a block checksum mismatch."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"the shard has no ids from {start} to {end}")
        start_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        offsets = (
            self._offsets[start_block : end_block + 1] - self._offsets[start_block]
        ).tolist()
        data = memoryview(
            self._source.read_at(offsets[-1], int(self._offsets[start_block]))
        )
        for block in range(end_block - start_block):
            if (
                zlib.crc32(data[offsets[block] : offsets[block + 1]])
                != self._checksums[start_block + block]
            ):
                raise ValueError(
                    f"block {start_block + block} of the token shard is damaged"
                )
        base_offset = start_block * self._block_ids
        return unpack_ids(data, self.bits, end - base_offset)[start - base_offset :]

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index in the shard."""
        return self.ids(self.starts[doc_index], self.starts[doc_index + 1])
