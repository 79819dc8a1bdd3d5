"""Task-local n-gram arrays, and the typed rows Spark uses to shuffle them to their shards.

A token is an ASCII-lowercased word or the end-of-text marker. Across tasks, tokens are identified
by 64-bit hash. Each task assigns ids only to its own words, so vocabulary size is unbounded.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Columns holding the word hash at each n-gram position, in order.
POSITION_COLUMNS = "first", "second", "third"

# Words are never empty, so this end-of-text marker cannot collide with one.
_END_TOKEN = b""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_tokens(text: bytes) -> np.ndarray:
    """Return the hashes of a text's words, followed by that of the end-of-text token."""
    return _hash_words([*text.lower().split(), _END_TOKEN])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(_is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def sums(group_ids: np.ndarray, counts: np.ndarray, min_groups: int = 0) -> np.ndarray:
    """Sum ``counts`` by group id, returning at least ``min_groups`` totals."""
    return np.bincount(group_ids, counts, min_groups).astype(np.int64)


def dense_rank_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct id pairs as two arrays, and each input pair's dense rank."""
    minor_bits = int(minor.max(initial=0)).bit_length()
    index_bits = len(minor).bit_length()
    keys = np.left_shift(major, minor_bits, dtype=np.int64)
    keys |= minor
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        # Packing the indices into the keys and sorting is several times faster than argsort.
        keys <<= index_bits
        keys |= np.arange(len(keys))
        keys.sort()
        order = keys & (1 << index_bits) - 1
        keys >>= index_bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    is_first = _is_run_start(keys)
    ranks = np.empty(len(keys), np.int32)
    keys = keys.compress(is_first)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    minor = keys.astype(np.int32) & (1 << minor_bits) - 1
    keys >>= minor_bits
    return keys.astype(np.int32), minor, ranks


def group_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``shard`` in ``shard_ids``, collecting each column into an array."""
    order = np.argsort(shard_ids, kind="stable")
    starts, _ = runs(shard_ids[order])
    offsets = np.append(starts, len(order))
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int64), **arrays}
    )


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams.

    ``words`` holds sorted word hashes. ``ids`` indexes into it, with one row per n-gram position.
    """

    words: np.ndarray
    ids: np.ndarray

    @classmethod
    def of_hashes(cls, hashes_by_position: Sequence[np.ndarray]) -> Self:
        """Build n-grams from one array of word hashes per position."""
        hashes = np.concatenate(hashes_by_position)
        codes, hashes = pd.factorize(hashes, size_hint=len(hashes) // 8)
        words, ids = np.unique(hashes, return_inverse=True)
        return cls(
            words, ids.astype(np.int32)[codes].reshape(len(hashes_by_position), -1)
        )

    @classmethod
    def of_texts(cls, texts: Sequence[bytes]) -> tuple[Self, np.ndarray]:
        """Return the trigram ending at each token, and the token count of each text.

        Each text is left-padded with two end-of-text tokens. Tokenization matches
        :func:`hash_tokens`, but each distinct word is hashed only once.
        """
        # The trailing space produces one empty word, which serves as the end-of-text token.
        terminated = pa.array(
            [(text.lower() + b" ").lstrip() for text in texts], pa.large_binary()
        )
        tokens = pc.ascii_split_whitespace(terminated.view(pa.large_string()))
        lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        encoded = tokens.flatten().view(pa.large_binary()).dictionary_encode()
        hashes = _hash_words(encoded.dictionary.to_numpy(zero_copy_only=False))
        words, ids = np.unique(hashes, return_inverse=True)
        ids = ids.astype(np.int32)[encoded.indices.to_numpy()]
        trigrams = np.stack([np.roll(ids, 2), np.roll(ids, 1), ids])
        trigrams[0, np.cumsum(lengths) - lengths] = ids[-1]
        return cls(words, trigrams), lengths

    def pairs(self) -> tuple[Self, np.ndarray, np.ndarray]:
        """Return the distinct bigrams, and the indices of each trigram's first and last bigram."""
        contexts, bigrams = self.ids[:2], self.ids[1:]
        # In contiguous text most contexts equal the previous bigram and need not be sorted again.
        unmatched = np.flatnonzero(
            (contexts != np.roll(bigrams, 1, axis=1)).any(axis=0)
        )
        pairs, inverse = self._replace(
            ids=np.hstack([contexts[:, unmatched], bigrams])
        ).distinct()
        bigram_indices = inverse[len(unmatched) :]
        context_indices = np.roll(bigram_indices, 1)
        context_indices[unmatched] = inverse[: len(unmatched)]
        return pairs, context_indices, bigram_indices

    def unigrams(self) -> Self:
        """Return one unigram per distinct word."""
        return self._replace(ids=np.arange(len(self.words))[None])

    def where(self, mask: np.ndarray) -> Self:
        """Filter the n-grams by a boolean ``mask``."""
        return self._replace(ids=self.ids.compress(mask, axis=1))

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the sorted distinct n-grams, and each original n-gram's index into them."""
        if len(self.ids) == 1:
            _, ids, inverse = dense_rank_pairs(np.zeros_like(self.ids[0]), self.ids[0])
            return self._replace(ids=ids[None]), inverse
        *ids_by_position, inverse = dense_rank_pairs(*self.ids[:2])
        for ids in self.ids[2:]:
            prefixes, last_ids, inverse = dense_rank_pairs(inverse, ids)
            ids_by_position = [
                *(word_ids[prefixes] for word_ids in ids_by_position),
                last_ids,
            ]
        return self._replace(ids=np.stack(ids_by_position)), inverse

    def shard_numbers(self, num_shards: int) -> np.ndarray:
        """Return the shard id of each n-gram.

        The shard key is the first two words. This spreads a frequent word across all shards, while
        colocating trigrams that share a context with each other and with that context's bigram.
        """
        hashes = self.words.view(np.uint64)
        mixed = (hashes * _HASH_MULTIPLIER).take(self.ids[0])
        if len(self.ids) > 1:
            mixed += hashes.take(self.ids[1])
            mixed *= _HASH_MULTIPLIER
        mixed >>= 32
        mixed *= np.uint64(num_shards)
        mixed >>= 32
        return mixed.astype(np.min_scalar_type(num_shards))

    def within(self, num_shards: int, wave: slice) -> Self:
        """Return the n-grams whose shard falls in the slice ``wave``."""
        shard_mask = np.zeros(num_shards, bool)
        shard_mask[wave] = True
        return self.where(shard_mask[self.shard_numbers(num_shards)])

    def rows(self, num_shards: int, **counts: np.ndarray) -> pa.RecordBatch:
        """Return one row per ``shard``, with an array column for each position and each count."""
        hash_columns = {
            name: self.words[ids] for name, ids in zip(POSITION_COLUMNS, self.ids)
        }
        return group_by_shard(self.shard_numbers(num_shards), **hash_columns, **counts)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)
