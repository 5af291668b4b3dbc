"""Vectorized byte-pair encoding (BPE) merges over batches of words stored in flat NumPy arrays.

In each round, a segmented minimum selects the lowest-ranked pair in every word, breaking ties by
leftmost position. All selected pairs are merged at once, then the arrays are compacted and words
with no mergeable pair are removed from the working set.

Each merge in a word costs one round, so very long words are processed in overlapping windows. A piece
sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text.
Windows can therefore be spliced at a shared piece without changing any token id.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np

from zonecast.llm.ragged import RaggedArray, lengths_to_offsets

WINDOW = 192
OVERLAP = 48

_WINDOW_BATCH_SIZE = 4096
_PAIR_HASH_BITS = 22
_NO_RANK = 1 << 62
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from a symbol pair to its merged piece and merge rank.

    A symbol is a multi-character piece id, the ``boundary`` sentinel, or a code point offset by ``boundary + 1``.
    """

    boundary: int
    _pairs: np.ndarray
    _results: np.ndarray
    _ranks: np.ndarray
    _lengths: np.ndarray
    _neighbours: np.ndarray

    @staticmethod
    def of(piece_to_id: Mapping[str, int], scores: Sequence[float]) -> MergeTable:
        """Build a table from the mergeable pieces and the scores of all ids. Higher scores merge first."""
        boundary, pair_to_id = len(scores), {}
        lengths = np.ones(boundary + 1, np.int64)
        adjacency = np.zeros(1 << _PAIR_HASH_BITS, bool)

        def to_symbol(text: str) -> int | None:
            return boundary + 1 + ord(text) if len(text) == 1 else piece_to_id.get(text)

        for piece, piece_id in piece_to_id.items():
            lengths[piece_id] = len(piece)
            for split in range(1, len(piece)):
                adjacency[_hash_pair(ord(piece[split - 1]), ord(piece[split]))] = True
                left = to_symbol(piece[:split])
                right = to_symbol(piece[split:])
                if left is not None and right is not None:
                    pair_to_id[left << 32 | right] = piece_id
        pairs, results = np.array(
            [*sorted(pair_to_id.items()), (np.iinfo(np.int64).max, boundary)]
        ).T.copy()
        _, ranks = np.unique(np.negative(scores), return_inverse=True)
        return MergeTable(
            boundary,
            pairs,
            results.astype(np.int32),
            np.append(ranks << 32, _NO_RANK),
            lengths,
            adjacency,
        )

    def word_bounds(self, texts: RaggedArray) -> np.ndarray:
        """Return word offsets, splitting at text starts and ends and between characters not adjacent in any piece."""
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours[
            _hash_pair(texts.values[:-1], texts.values[1:])
        ]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge each word's code points until no mergeable pair remains and return the resulting symbols."""
        short_indices = np.flatnonzero(words.lengths <= WINDOW)
        long_indices = np.flatnonzero(words.lengths > WINDOW)
        merged = RaggedArray.stack(
            [
                self._rounds(words.take(short_indices)),
                *map(self._by_windows, words.take(long_indices)),
            ]
        )
        return merged.take(np.argsort(np.concatenate([short_indices, long_indices])))

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._results[indices], self.boundary
        )

    def _rounds(self, words: RaggedArray) -> RaggedArray:
        # Each word ends in a sentinel that never merges; ``pieces[i]`` is the result of merging symbols i and i + 1.
        symbols = np.insert(
            words.values.astype(np.int32) + self.boundary + 1,
            words.offsets[1:],
            self.boundary,
        )
        pieces = self._piece_of(symbols, np.roll(symbols, -1))
        word_ids = np.arange(len(words))
        lengths = words.lengths + 1
        finished = [RaggedArray(symbols[:0], lengths_to_offsets(lengths[:0]))]
        finished_word_ids = [word_ids[:0]]
        while len(word_ids):
            starts = lengths_to_offsets(lengths)[:-1]
            best_pairs = np.minimum.reduceat(
                self._ranks[pieces] | np.arange(len(pieces)), starts
            )
            can_merge = best_pairs < _NO_RANK
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                RaggedArray(
                    symbols[~keep_mask], lengths_to_offsets(lengths[~can_merge])
                )
            )
            finished_word_ids.append(word_ids[~can_merge])

            merge_pos = best_pairs[can_merge] & _POSITION_MASK
            symbols[merge_pos], keep_mask[merge_pos + 1] = pieces[merge_pos], False
            symbols = symbols[keep_mask]
            pieces = pieces[keep_mask]
            word_ids = word_ids[can_merge]
            lengths = lengths[can_merge] - 1
            merge_pos += lengths_to_offsets(lengths)[:-1] - starts[can_merge]
            pieces[merge_pos - 1] = self._piece_of(
                symbols[merge_pos - 1], symbols[merge_pos]
            )
            pieces[merge_pos] = self._piece_of(
                symbols[merge_pos], symbols[merge_pos + 1]
            )
        merged = RaggedArray.stack(finished).take(
            np.argsort(np.concatenate(finished_word_ids))
        )
        return merged.where(merged.values != self.boundary)

    def _by_windows(self, word: np.ndarray) -> RaggedArray:
        starts = range(0, len(word) - OVERLAP, WINDOW - OVERLAP)
        window_cache = {}

        def merge_and_cache(windows: Sequence[bytes]) -> None:
            lengths = np.array([len(window) // word.itemsize for window in windows])
            merged = self._rounds(
                RaggedArray(
                    np.frombuffer(b"".join(windows), word.dtype),
                    lengths_to_offsets(lengths),
                )
            )
            window_cache.update(zip(windows, merged))

        for windows in batched(
            {word[start : start + WINDOW].tobytes() for start in starts},
            _WINDOW_BATCH_SIZE,
        ):
            merge_and_cache(windows)
        symbols, offsets = [], [0]
        for start in starts:
            stop, backoff = start + WINDOW, 1
            while not self._splice(
                symbols, offsets, start, window_cache[word[start:stop].tobytes()]
            ):
                # Periodic text can leave the window misaligned. Retry from an earlier piece boundary.
                start, backoff = (
                    offsets[bisect_right(offsets, max(start - backoff, 0)) - 1],
                    2 * backoff,
                )
                if (window := word[start:stop].tobytes()) not in window_cache:
                    merge_and_cache([window])
        return RaggedArray(np.array(symbols, np.int32), np.array([0, len(symbols)]))

    def _splice(
        self, symbols: list[int], offsets: list[int], start: int, window: np.ndarray
    ) -> bool:
        """Splice the window into ``symbols`` in place at the first matching span. Return False if none matches."""
        window_offsets = (
            start + lengths_to_offsets(self._lengths[np.minimum(window, self.boundary)])
        ).tolist()
        for index, span in enumerate(pairwise(window_offsets)):
            splice_pos = bisect_right(offsets, span[0]) - 1
            if start == 0 or tuple(offsets[splice_pos : splice_pos + 2]) == span:
                symbols[splice_pos:], offsets[splice_pos:] = (
                    window[index:].tolist(),
                    window_offsets[index:],
                )
                return True
        return False


def _hash_pair(first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray | int:
    """Hash two code points. Collisions are harmless: they only cause a word split to be skipped."""
    return (first << (_PAIR_HASH_BITS // 2) ^ second) & ((1 << _PAIR_HASH_BITS) - 1)
