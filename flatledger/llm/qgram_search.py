"""Find approximate matches of windows of indexed texts using the q-gram lemma (Rasmussen et al., 2006).

If a window of n characters matches with at most k edits, then at least `n + 1 - (k + 1) q` of its q-grams
match exactly, on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams (hits) are therefore
counted in overlapping bands of diagonals, and only the bands that reach this threshold are aligned. The
filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flatledger.llm.batches import (
    code_points,
    chunk_ranges,
    concat_ranges,
    lengths_to_offsets,
)

_SPACE, _GAP = ord(" "), 0
_HASH_MULTIPLIER = np.uint32(2654435761)
_HITS_AT_ONCE = 1 << 18
_PROMISING_AT_ONCE = 1 << 13
_REGION_BATCH_SIZE = 1 << 13
_DIAGONAL_BITS = 36
_CORES_PER_WINDOW = 5

# Maps alphanumerics to lower case and everything else to a space. Code points above U+FFFF are left unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, range(1 << 16))
    ],
    np.uint32,
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching. Lengths refer to normalised text.

    Each item is split into sliding windows of `window` characters, one every `stride` and one at its end.
    Shorter items are matched whole, and those under `shortest` characters are skipped to avoid chance matches.

    Every run of `words` words with a length between `shortest` and `window` is also a window, to catch short
    excerpts. Runs are measured in words because unrelated texts share common phrases of a few long words.
    """

    window: int = 80
    stride: int = 1
    edit_percent: int = 10
    shortest: int = 20
    q: int = 8
    words: int = 8

    def __post_init__(self):
        if (
            not 0 < self.stride <= self.window
            or not self.q <= self.shortest <= self.window
        ):
            raise ValueError(
                "stride and shortest must fit in a window, and q in shortest"
            )
        if self.words < 1:
            raise ValueError("a run needs at least one word")

    def max_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return `edit_percent` of each length, capped so that the lemma still guarantees one shared q-gram."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)

    def max_run_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return `max_edits` for word runs, reduced by one for runs short enough to match by chance."""
        return np.clip(lengths // self.q - 2, 0, self.max_edits(lengths))


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with punctuation and whitespace runs collapsed to one space, and the keep mask."""
    codes = code_points(text)
    folded = np.where(
        codes < len(_CASE_FOLD_TABLE), _CASE_FOLD_TABLE.take(codes, mode="clip"), codes
    )
    keep_mask = folded != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    return folded[keep_mask], keep_mask


class QGramIndex:
    """Inverted index holding the concatenated items, their windows, and a hash table from q-grams to offsets."""

    def __init__(self, texts: Sequence[str], config: MatchConfig):
        self._matching = config
        items = [
            codes[:-1] if _SPACE in codes[-1:] else codes
            for codes, _ in map(normalise, texts)
        ]
        items = [
            codes if len(codes) >= config.shortest else codes[:0] for codes in items
        ]
        lengths = np.array(list(map(len, items)), np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        self._codes = np.concatenate([*items, np.zeros(config.window, np.uint32)])
        self._item_at = np.repeat(np.arange(len(items), dtype=np.int32), lengths)

        by_char = _build_char_windows(starts, lengths, config)
        by_word = _build_word_windows(items, starts, config)
        self._first, self._length, self._budget = np.concatenate(
            [by_char, by_word], axis=1, dtype=np.int32
        )
        self._item, self._end = self._item_at[self._first], self._first + self._length
        self._window_counts = np.bincount(self._item, minlength=len(items))
        self._needed = self._length + 1 - (self._budget + 1) * config.q
        # Within each kind of window (character or word), both the starts and the ends are sorted.
        self._kinds = slice(0, by_char.shape[1]), slice(by_char.shape[1], None)
        self._needed_of_item = np.full(
            (len(self._kinds), len(items)), np.iinfo(np.int32).max, np.int32
        )
        for kind, min_hits in zip(self._kinds, self._needed_of_item, strict=True):
            np.minimum.at(min_hits, self._item[kind], self._needed[kind])
        self._half_band = int(self._budget.max(initial=1))

        offsets = concat_ranges(starts, np.maximum(lengths + 1 - config.q, 0))
        self._slot_bits = min(max(len(offsets), 1).bit_length() + 4, 22)
        slots = self._slots(self._codes)[offsets]
        self._places = offsets[np.argsort(slots, kind="stable")].astype(np.int32)
        self._slot_starts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._slot_starts) > 0

    def search(
        self, texts: Sequence[str]
    ) -> list[list[tuple[int, int, int, int, float]]]:
        """Return each text's matches as (item index, start, end, minimum edits, fraction of windows matched).

        The span runs from the first matched window to the last, in code points, and may be off by the edit count.
        """
        normalised = list(map(normalise, texts))
        # Pad between texts so that no alignment can cross from one into the next.
        gap = np.full(self._matching.window + 2 * self._half_band, _GAP, np.uint32)
        codes = np.concatenate(
            [gap, *(part for text, _ in normalised for part in (text, gap))]
        )
        starts = lengths_to_offsets(
            [len(text) + len(gap) for text, _ in normalised]
        ) + len(gap)

        windows, positions, edits = np.concatenate(
            [np.empty((3, 0), np.int64), *self._occurrences(codes)], axis=1
        )
        text_ids = (
            np.searchsorted(
                starts, positions + self._length[windows] // 2, side="right"
            )
            - 1
        )
        pair_keys = text_ids * len(self._window_counts) + self._item[windows]
        order = np.argsort(pair_keys)
        matches = [[] for _ in texts]
        for group in np.split(
            order, np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        )[1:]:
            text_id, item_id = divmod(
                int(pair_keys[group[0]]), len(self._window_counts)
            )
            span = (
                positions[group].min(),
                (positions[group] + self._length[windows[group]]).max() - 1,
            )
            start, last = (
                np.flatnonzero(normalised[text_id][1])
                .take(span - starts[text_id], mode="clip")
                .tolist()
            )
            coverage = len(np.unique(windows[group])) / int(
                self._window_counts[item_id]
            )
            matches[text_id].append(
                (item_id, start, last + 1, int(edits[group].min()), coverage)
            )
        return matches

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(codes) + 1 - self._matching.q, np.uint32)
        for offset in range(self._matching.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self._slot_bits)

    def _occurrences(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matched windows, positions and edit counts. Batches overlap by the longest alignment."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self._is_used.take(slots))
        # Skip padding: its hash may collide with a real q-gram, and its bands would extend beyond the texts.
        positions = positions[codes.take(positions) != _GAP]
        slots = slots[positions]
        slot_starts = self._slot_starts.take(slots)
        counts = self._slot_starts.take(slots + 1) - slot_starts
        overlap = self._matching.window + self._half_band
        for start, end in chunk_ranges(counts, _HITS_AT_ONCE):
            batch = slice(
                start, np.searchsorted(positions, positions[end - 1] + overlap)
            )
            offsets = self._places.take(
                concat_ranges(slot_starts[batch], counts[batch])
            )
            hits = self._passing(
                np.repeat(positions[batch], counts[batch]),
                offsets,
                self._needed_of_item.min(axis=0),
            )
            yield from self._occurrences_at(codes, *hits, overlap)

    def _occurrences_at(
        self,
        codes: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
        overlap: int,
    ) -> Iterator[np.ndarray]:
        """Verify candidate hits in smaller overlapping batches, since each hit fans out to many windows."""
        for i in range(0, len(offsets), _PROMISING_AT_ONCE):
            batch = slice(
                i,
                np.searchsorted(
                    positions, positions[i : i + _PROMISING_AT_ONCE][-1] + overlap
                ),
            )
            windows, diagonals = self._regions(positions[batch], offsets[batch])
            for j in range(0, len(windows), _REGION_BATCH_SIZE):
                region_batch = slice(j, j + _REGION_BATCH_SIZE)
                yield from self._verify(
                    codes, windows[region_batch], diagonals[region_batch]
                )

    def _regions(
        self, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and first diagonal of each band with enough shared q-grams.

        Hits are filtered per item first, so most of them never need to be counted per window.
        """
        hits, keys = (positions, offsets), []
        for kind, min_hits in zip(self._kinds, self._needed_of_item, strict=True):
            positions, offsets = self._passing(*hits, min_hits)
            first_windows = np.searchsorted(self._end[kind], offsets + self._matching.q)
            counts = np.maximum(
                np.searchsorted(self._first[kind], offsets, side="right")
                - first_windows,
                0,
            )
            windows = concat_ranges(first_windows + kind.start, counts)
            keys.append(
                self._half_bands(
                    windows, np.repeat(positions - offsets + len(self._codes), counts)
                )
            )
        windows, bands = np.divmod(
            _find_candidate_bands(np.concatenate(keys), self._needed),
            1 << _DIAGONAL_BITS,
        )
        return (
            windows,
            (bands - 1) * self._half_band - len(self._codes) + self._first[windows],
        )

    def _passing(
        self, positions: np.ndarray, offsets: np.ndarray, min_hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hits in bands that reach their item's minimum hit count."""
        keys = self._half_bands(
            self._item_at.take(offsets), positions - offsets + len(self._codes)
        )
        bands = _find_candidate_bands(keys, min_hits)
        passing = np.flatnonzero(
            pc.is_in(keys, pa.array(np.append(bands, bands + 1))).to_numpy(
                zero_copy_only=False
            )
        )
        return positions[passing], offsets[passing]

    def _half_bands(self, ids: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Pack item or window ids and half-band indices into keys. Indices start at 1 so each has a predecessor."""
        return (
            (ids.astype(np.int64) << _DIAGONAL_BITS) + diagonals // self._half_band + 1
        )

    def _verify(
        self, codes: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the windows that match within their bands, with their positions and edit counts."""
        is_candidate = self._has_core(codes, windows, diagonals)
        windows = windows[is_candidate]
        diagonals = diagonals[is_candidate]
        is_exact, positions = self._verbatim(codes, windows, diagonals)
        yield np.stack([windows, positions, np.zeros_like(windows)])[:, is_exact]
        windows = windows[~is_exact]
        diagonals = diagonals[~is_exact]
        matched, positions, edits = self._align(
            codes,
            diagonals,
            self._first[windows],
            self._length[windows],
            self._budget[windows],
        )
        yield np.stack([windows[matched], positions, edits])

    def _has_core(
        self, codes: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that can still match after aligning their cores.

        Adjacent full-length windows share a core substring. If it exceeds the edit budget, they all do.
        """
        step = -(-self._matching.window // _CORES_PER_WINDOW)
        is_full = self._length[windows] == self._matching.window
        starts = self._first[windows[is_full]].astype(np.int64)
        budgets = self._budget[windows[is_full]]
        shifts = -starts % step
        starts = starts + shifts
        diagonals = diagonals[is_full] + shifts
        _, cores, core_ids = np.unique(
            (starts << _DIAGONAL_BITS) + diagonals,
            return_index=True,
            return_inverse=True,
        )
        lengths = np.full(len(cores), self._matching.window + 1 - step)
        matched = self._align(
            codes, diagonals[cores], starts[cores], lengths, budgets[cores]
        )[0]
        mask = ~is_full
        mask[is_full] = np.isin(core_ids, matched)
        return mask

    def _align(
        self,
        codes: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
    ) -> np.ndarray:
        """Return the indices, positions and edit counts of item substrings whose banded edit distance is in budget.

        An alignment may start and end on any diagonal. Each matrix row is computed for all substrings at once.
        """
        band = np.arange(2 * self._half_band, dtype=np.int16)[:, None]
        costs = np.zeros((len(band), len(starts)), np.int16)
        matches = [np.empty((3, 0), np.int64)]
        active, row = np.arange(len(starts)), 0
        while len(active):
            next_costs = costs + (
                codes.take(diagonals + row + band) != self._codes[starts[active] + row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band) + band
            row = row + 1
            edits = costs.min(axis=0)
            within_budget = edits <= budgets[active]
            complete = lengths[active] == row
            if (matched := within_budget & complete).any():
                matches.append(
                    [
                        active[matched],
                        diagonals[matched] + costs[:, matched].argmin(axis=0),
                        edits[matched],
                    ]
                )
            if not (pending := within_budget & ~complete).all():
                active = active[pending]
                diagonals = diagonals[pending]
                costs = costs[:, pending]
        return np.concatenate(matches, axis=1)

    def _verbatim(
        self, codes: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of exact matches, which can skip alignment, and the positions checked.

        Each window is checked where its first q-gram occurs in its band.
        """
        size = self._matching.window
        starts = self._first[windows]
        band = diagonals + np.arange(2 * self._half_band)[:, None]
        is_start = np.all(
            [
                codes.take(band + row) == self._codes[starts + row]
                for row in range(self._matching.q)
            ],
            0,
        )
        positions = diagonals + is_start.argmax(axis=0)
        mismatches = (
            sliding_window_view(codes, size)[positions]
            != sliding_window_view(self._codes, size)[starts]
        )
        return (
            ~(mismatches & (np.arange(size) < self._length[windows, None])).any(axis=1),
            positions,
        )


def _build_char_windows(
    starts: np.ndarray, lengths: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Return the starts, lengths and edit budgets of the character windows."""
    max_offsets = np.maximum(lengths - config.window, 0)
    counts = np.where(lengths > 0, -(-max_offsets // config.stride) + 1, 0)
    offsets = np.minimum(
        concat_ranges(np.zeros_like(lengths), counts) * config.stride,
        max_offsets.repeat(counts),
    )
    sizes = np.minimum(lengths, config.window).repeat(counts)
    return np.stack([starts.repeat(counts) + offsets, sizes, config.max_edits(sizes)])


def _build_word_windows(
    items: Sequence[np.ndarray], starts: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Return the starts, lengths and edit budgets of the word windows."""
    windows = [np.empty((2, 0), np.int64)]
    for codes, start in zip(items, starts, strict=True):
        bounds = np.concatenate(
            [[0], np.flatnonzero(codes == _SPACE) + 1, [len(codes) + 1]]
        )
        window_starts = bounds[: -config.words]
        windows.append(
            [start + window_starts, bounds[config.words :] - 1 - window_starts]
        )
    window_starts, sizes = np.concatenate(windows, axis=1)
    in_range = (config.shortest <= sizes) & (sizes < config.window)
    return np.stack([window_starts, sizes, config.max_run_edits(sizes)])[:, in_range]


def _find_candidate_bands(keys: np.ndarray, min_hits: np.ndarray) -> np.ndarray:
    """Return the first half-band key of each band that reaches the minimum hit count of its item or window."""
    keys, hits = np.unique(keys, return_counts=True)
    thresholds = min_hits.take(keys >> _DIAGONAL_BITS)
    band_hits = (
        hits + np.append(np.where(np.diff(keys) == 1, hits[1:], 0), 0)[: len(hits)]
    )
    return np.union1d(keys[band_hits >= thresholds], keys[hits >= thresholds] - 1)
