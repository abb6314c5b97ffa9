"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flatledger.llm.batches import lengths_to_offsets, text_chunk_slices

_PORTION_BYTES = 4 * 1024 * 1024
_MAX_KNOWN_BYTES = 16 * 1024 * 1024
_TEXTS_PER_CALL = 256

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Per-word encoding is used only if the tokenizer ignores whitespace and encodes these texts the same either way.
_PROBE_TEXTS = [
    " It's  in the\tNew York,\n\n1 000.5 ... ( é \x0b中 文\x0cof a\r\n",
    "e.g., U.S.'s end.) a,b.\u0301 Z.",
]

# Document ids, per-document token counts, and flattened token ids.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the tasks, so executors don't need a copy of the file."""

    definition: str
    size: int
    word_by_word: bool

    @classmethod
    def load(cls, name: str, tokenizer_dir: str | None = None) -> "Vocabulary":
        """Load a vocabulary file from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
        definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        tokenizer = _tokenizer(definition)
        probes = _PROBE_TEXTS + [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        encodings_match = (
            _CachingWordEncoder(tokenizer)
            .encode(pa.array(probes))
            .equals(_encode(tokenizer, probes))
        )
        spaced_ids, plain_ids = _encode(tokenizer, ["\n\n a \t\n\n\n b  ", "a b"])
        return cls(
            definition,
            max(tokenizer.get_vocab().values()) + 1,
            encodings_match and spaced_ids == plain_ids,
        )

    def bits(self, end_id: int) -> int:
        """Return the minimum bit width that fits every token id, including `end_id`."""
        return max(self.size - 1, end_id, 1).bit_length()

    def encoder(
        self, spark: SparkSession, end_id: int
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
        """Return an executor-side function that encodes batches of `doc_id` and `text` in chunks.

        `end_id` is appended to every document. No other tokens are added, and nothing is truncated.
        """
        # Python workers retain broadcast values across tasks, which lets them reuse the word cache.
        worker_cache = spark.sparkContext.broadcast([])

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            if not worker_cache.value:
                worker_cache.value.extend(
                    [
                        tokenizer := _tokenizer(self.definition),
                        _CachingWordEncoder(tokenizer),
                    ]
                )
            tokenizer, word_encoder = worker_cache.value
            for batch in batches:
                for chunk_slice in text_chunk_slices(batch["text"], _PORTION_BYTES):
                    texts = batch["text"][chunk_slice]
                    encoded = (
                        word_encoder.encode(texts)
                        if self.word_by_word
                        else _encode(tokenizer, texts.to_pylist())
                    )
                    offsets = encoded.offsets.to_numpy()
                    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
                    yield batch["doc_id"][chunk_slice], np.diff(offsets) + 1, ids

        return encode


class _CachingWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = _encode(tokenizer, [])
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        while self._words.nbytes > _MAX_KNOWN_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        words, first_word_indices = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        # Look up cached words in this batch's dictionary, not the reverse, to keep the hash table small.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        ids_per_word = ids.take(cache_indices).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices), ids_per_word.values
        )

    def _encode_new(self, words: pa.Array) -> pa.LargeListArray:
        words = pc.ascii_ltrim_whitespace(words)
        joinable = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        encoded = [
            self._encode_together(batch)
            for batch in batched(words.filter(joinable).to_pylist(), _TEXTS_PER_CALL)
        ]
        encoded.append(_encode(self._tokenizer, words.filter(~joinable).to_pylist()))
        return pa.concat_arrays(encoded).take(
            np.where(joinable, joinable.cumsum(), joinable.sum() + (~joinable).cumsum())
            - 1
        )

    def _encode_together(self, words: tuple[str, ...]) -> pa.LargeListArray:
        """Encode the words as one string, which halves the cost, then split on end-of-word tokens.

        Falls back to encoding them separately if the number of end-of-word tokens differs from the word count.
        """
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )[0].ids,
            np.uint32,
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return _encode(self._tokenizer, words)
        return pa.LargeListArray.from_arrays(np.append(0, end_offsets), ids)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before ASCII whitespace and between a letter and a period or comma.

    Returns the flattened words and each text's offset into them.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    chars = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_boundary = np.append(
        (chars == ord(" ")) | ((chars >= ord("\t")) & (chars <= ord("\r"))), True
    )
    punct_indices = np.flatnonzero((chars == ord(".")) | (chars == ord(",")))
    is_boundary[punct_indices[_IS_LETTER[chars[punct_indices - 1]]]] = is_boundary[
        text_offsets
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        texts.type,
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), data_buffer],
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.LargeListArray:
    lengths, ids = [], [np.empty(0, np.uint32)]
    for batch in batched(texts, _TEXTS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        lengths += map(len, encodings)
        ids.append(
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
        )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), np.concatenate(ids)
    )
