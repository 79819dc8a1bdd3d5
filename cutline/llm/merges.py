"""Apply byte-pair encoding (BPE) merges to a batch of words using an inverted index of pairs.

The words are concatenated into one linked list of symbols. The index maps the rank of each
mergeable pair to all positions where it occurs. Each step merges every occurrence of the lowest
rank and reindexes only the adjacent pairs. Entries invalidated by a merge are deleted lazily: they
stay in the index and are skipped when their rank is processed.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

# Sentinel for a symbol merged into its left neighbor, or for a missing neighbor.
_NONE = -1

_INSERT_BATCH_SIZE = 2**17


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` token ids, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        left, right, merged = self.merges.T
        ranks = np.arange(len(self.merges))
        creation_rank = np.full(self.merges.max(initial=0) + 1, _NONE)
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "Every merge must rank after the merges that make its two parts"
            )
        pair_keys = left << 32 | right
        self._ranks = np.append(np.argsort(pair_keys), _NONE).astype(np.int32)
        self._pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._ranks[indices], _NONE)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within each word ``symbols[offsets[i]:offsets[i + 1]]``.

        Words must be non-empty. Returns the tokens and their offsets.
        """
        index = _PairIndex(self, symbols, offsets)
        for rank, positions in index.by_ascending_rank():
            index.merge(positions, *self.merges[rank].tolist())
        is_token = index.symbols != _NONE
        lengths = np.add.reduceat(is_token, offsets[:-1], dtype=np.int32)
        return index.symbols[is_token], np.append(0, np.cumsum(lengths))


class _PairIndex:
    def __init__(self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray):
        self.symbols = symbols.astype(np.int32)
        self._table = table
        all_positions = np.arange(len(symbols), dtype=np.int32)
        self._previous = all_positions - 1
        self._next = all_positions + 1
        self._previous[offsets[:-1]] = self._next[offsets[1:] - 1] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols), _INSERT_BATCH_SIZE):
            self._enter(all_positions[start : start + _INSERT_BATCH_SIZE])

    def by_ascending_rank(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank and its sorted positions until the heap is empty."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.sort(np.concatenate(self._positions.pop(rank)))

    def merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        """Merge the pair at ``positions`` (sorted ascending), skipping stale entries."""
        right_positions = self._next[positions]
        is_valid = (self.symbols[positions] == left) & (
            self.symbols[right_positions] == right
        )
        positions = positions[is_valid & (right_positions != _NONE)]
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self._next[positions]
        following = self._next[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged, _NONE
        self._next[positions] = following
        self._previous[following[following != _NONE]] = positions[following != _NONE]

        preceding = self._previous[positions]
        is_unmerged = (preceding != _NONE) & (
            preceding != np.append(_NONE, positions)[:-1]
        )
        self._enter(np.concatenate([preceding[is_unmerged], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        overlaps = np.append(_NONE, self._next[positions])[:-1] == positions
        run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` by rank."""
        positions = positions[self._next[positions] != _NONE]
        ranks = self._table.rank_of(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.append(_NONE, ranks)[:-1] != ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop].copy())
