"""Split texts into passages of similar length and encode each as a language-agnostic feature vector."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from flatledger.llm.batches import code_points

PASSAGE_CHARS = 400

# Character classes in match order: single characters, then Unicode categories, then their major classes.
_CHAR_CLASSES = ["\n", " ", ".", ",", "!", "Ll", "Lu", "L", "N", "P", "S", "other"]
_CHAR_CLASS_ALIASES = {
    "\t": " ",
    "\r": " ",
    "?": "!",
    ";": ",",
    ":": ",",
    "Z": " ",
    "M": "L",
}
_MAX_WORD_LENGTH = 14
_WORD_BUCKETS = 64
_HASH_MULTIPLIER = np.uint32(2654435761)

NUM_FEATURES = len(_CHAR_CLASSES) ** 2 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 4


def split_passages(text: str) -> Iterator[str]:
    """Split the text into passages of at most `PASSAGE_CHARS` characters. Empty text yields one empty passage."""
    count = max(-(-len(text) // PASSAGE_CHARS), 1)
    return (
        text[len(text) * index // count : len(text) * (index + 1) // count]
        for index in range(count)
    )


def encode(passages: Sequence[str]) -> np.ndarray:
    """Encode passages as character-class bigram, word-length and hashed-word frequencies, plus repetition rates."""
    num_passages = len(passages)
    codes = code_points("\n" + "\n".join(passages) + "\n")
    classes = _CHAR_CLASS_LOOKUP[np.minimum(codes, len(_CHAR_CLASS_LOOKUP) - 1)]
    char_counts = np.fromiter(map(len, passages), np.int64, num_passages) + 1
    char_rows = np.repeat(np.arange(num_passages), char_counts)

    in_word = classes > _CHAR_CLASSES.index(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    word_codes = codes * in_word
    char_bigram_hashes = (
        _mix_hash(word_codes[:-1] * _HASH_MULTIPLIER + word_codes[1:]) * in_word[:-1]
    )
    word_hashes = _mix_hash(
        np.add.reduceat(char_bigram_hashes, starts, dtype=np.uint32)
    )
    word_rows = char_rows[starts]
    word_counts = np.maximum(np.bincount(word_rows, minlength=num_passages), 1)

    def count_by_passage(
        rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            rows * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    def compute_repeat_rate(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages)
            / word_counts
        )

    row_prefixes = word_rows << 32
    word_bigram_keys = (
        row_prefixes[1:] | (word_hashes[1:] + word_hashes[:-1] * _HASH_MULTIPLIER)
    )[row_prefixes[1:] == row_prefixes[:-1]]
    features = [
        count_by_passage(
            char_rows,
            classes[:-1] * len(_CHAR_CLASSES) + classes[1:],
            len(_CHAR_CLASSES) ** 2,
        )
        / char_counts[:, None],
        count_by_passage(
            word_rows, np.minimum(ends - starts, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH
        )
        / word_counts[:, None],
        count_by_passage(word_rows, word_hashes % _WORD_BUCKETS, _WORD_BUCKETS)
        / word_counts[:, None],
        compute_repeat_rate(row_prefixes | word_hashes),
        compute_repeat_rate(np.sort(row_prefixes | word_hashes)),
        compute_repeat_rate(np.sort(word_bigram_keys)),
        char_counts / PASSAGE_CHARS,
    ]
    # The square root stabilizes variance, so rare and frequent features have similar noise.
    return np.sqrt(np.column_stack(features), dtype=np.float32)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 15)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    names = [*([] if char.isalpha() else [char]), category, category[0], "other"]
    return next(
        _CHAR_CLASSES.index(name)
        for name in map(_CHAR_CLASS_ALIASES.get, names, names)
        if name in _CHAR_CLASSES
    )


# The table ends at the replacement character (U+FFFD, a symbol); higher code points are clamped to it.
_CHAR_CLASS_LOOKUP = np.array(
    [_classify_char(chr(code)) for code in range(0xFFFE)], np.uint8
)
