"""Trigram model shards, stored as Elias-Fano tries in memory-mapped files.

The tries follow Pibiri and Venturini (2017). A shard's first level is its vocabulary of sorted word
hashes, whose positions are the shard-local word ids. Each further word of an n-gram adds a level.

Within a level, a node's children are sorted by word id, and each id is offset by the last value
stored before those children. This makes the whole level one monotone sequence, like its pointers.

A bigram that does not end a text is also a trigram context in the shard with the same number. Its
count is stored against that context's node, which avoids storing or looking up its words twice.

Together the shards provide the terms of interpolated modified Kneser-Ney smoothing: an n-gram's
discounted mass (``kept``) and its context's back-off mass for the lower-order n-gram (``freed``).
For trigrams, both are normalised by the context's total and quantised to one byte each. Bigrams and
unigrams have exact counts.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple, Self, get_type_hints

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from cutline.llm.elias_fano import EliasFano
from cutline.llm.ngrams import NGrams, runs, sums

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = 0.75, 1.0, 1.5


class QuantisedLogs(NamedTuple):
    """Base-10 logarithms, each encoded as the index of the nearest of 256 evenly spaced levels."""

    codes: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Quantise the logarithms of values in (0, 1]."""
        logarithms = np.log10(values)
        step = logarithms.min(initial=-1e-9) / 255
        return cls(np.rint(logarithms / step).astype(np.uint8), step * np.arange(256))

    def at(self, positions: np.ndarray, missing: float) -> np.ndarray:
        """Decode the values at ``positions``, returning ``missing`` where the position is -1."""
        found = positions >= 0
        values = np.full(len(positions), missing, np.float32)
        values[found] = (10**self.steps)[self.codes[positions[found]]]
        return values


class TrieLevel(NamedTuple):
    """One trie level: the start offset of each parent's children, and the children's word ids."""

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, word_ids: np.ndarray, child_counts: np.ndarray) -> Self:
        """Build a level from its nodes' word ids and the child counts, both in parent order."""
        pointers = np.append(0, np.cumsum(child_counts, dtype=np.int64))
        padded = np.append(0, word_ids).astype(np.int64)
        last_ids = padded[pointers[1:]] * (child_counts > 0)
        padded[1:] += (np.cumsum(last_ids) - last_ids).repeat(child_counts)
        return cls(EliasFano.of(pointers), EliasFano.of(padded))

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return each parent's child node for the given word id, or -1 if there is none."""
        nodes = np.full(len(parents), -1)
        valid = np.flatnonzero((parents >= 0) & (word_ids >= 0))
        start, stop = self.pointers.at(parents[valid] + [[0], [1]])
        # The sequence has a leading 0, so node n is at index n + 1 and the preceding value is at n.
        found = self.words.find(
            self.words.at(start) + word_ids[valid], start + 1, stop + 1
        )
        nodes[valid] = np.maximum(found - 1, -1)
        return nodes

    def family_sizes(self) -> np.ndarray:
        """Return the number of children of each parent."""
        return np.diff(_decode_sequence(self.pointers))

    def parents(self) -> np.ndarray:
        """Return the parent index of every node."""
        sizes = self.family_sizes()
        return np.arange(len(sizes)).repeat(sizes)

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent index and word id of every node."""
        sizes = self.family_sizes()
        values = _decode_sequence(self.words)
        offsets = values[np.cumsum(sizes) - sizes]
        return np.arange(len(sizes)).repeat(sizes), values[1:] - offsets.repeat(sizes)


class Trie(NamedTuple):
    """A trigram trie: the vocabulary, the two-word contexts and their successor words."""

    words: np.ndarray
    contexts: TrieLevel
    successors: TrieLevel

    @classmethod
    def of(cls, trigrams: NGrams) -> Self:
        """Build a trie from sorted, distinct trigrams."""
        vocab, (first, second, third) = trigrams
        starts, sizes = runs(_pack_id_pairs(first, second))
        contexts = TrieLevel.of(
            second[starts], np.bincount(first[starts], minlength=len(vocab))
        )
        return cls(vocab, contexts, TrieLevel.of(third, sizes))

    def bigrams(self) -> NGrams:
        """Return the last two words of each trigram."""
        (_, second), (contexts, third) = self.contexts.nodes(), self.successors.nodes()
        return NGrams(self.words, np.stack([second[contexts], third]))


class TrigramCounts(NamedTuple):
    """Raw counts of all trigrams in a shard's contexts, before corpus-wide discounting."""

    trie: Trie
    counts: np.ndarray

    @classmethod
    def build(cls, trigrams: NGrams, counts: np.ndarray) -> Self:
        """Build from sorted, distinct trigrams and their counts."""
        return cls(Trie.of(trigrams), _downcast_counts(counts))


class TrigramShard(NamedTuple):
    """All trigrams in a shard's contexts, with discounted probabilities and back-off weights."""

    trie: Trie
    backoffs: QuantisedLogs
    probabilities: QuantisedLogs

    @classmethod
    def of(cls, raw: TrigramCounts, discounts: np.ndarray) -> Self:
        """Build a shard from raw counts and the discounts for counts of 0, 1, 2 and 3+."""
        sizes = raw.trie.successors.family_sizes()
        discount = discounts[raw.counts.clip(0, 3)]
        contexts = np.arange(len(sizes)).repeat(sizes)
        totals = np.bincount(contexts, raw.counts)
        backoffs = QuantisedLogs.of(np.bincount(contexts, discount) / totals)
        return cls(
            raw.trie,
            backoffs,
            QuantisedLogs.of((raw.counts - discount) / totals[contexts]),
        )

    def kept(self, contexts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the discounted trigram probability for each context node and next word id."""
        return self.probabilities.at(
            self.trie.successors.children(contexts, word_ids), missing=0
        )

    def freed(self, contexts: np.ndarray) -> np.ndarray:
        """Return the back-off weight of each context node, or 1 for an unseen context."""
        return self.backoffs.at(contexts, missing=1)


class BigramShard(NamedTuple):
    """Continuation counts: how many distinct words precede each bigram across the whole corpus.

    Most are in ``by_context``, indexed by trigram context node. The rest are in ``others``, indexed
    by a small separate trie.
    """

    words: np.ndarray
    successors: TrieLevel
    others: np.ndarray
    by_context: np.ndarray

    @classmethod
    def build(cls, trie: Trie, bigrams: NGrams, counts: np.ndarray) -> Self:
        """Build from the same shard's trigram trie and sorted, distinct bigrams with counts."""
        (ids,) = _lookup_word_ids(trie.words, [bigrams.words])
        # Nearly every context is looked up, in sorted order, so a merge is faster than trie search.
        context_keys = _pack_id_pairs(*trie.contexts.nodes())
        bigram_keys = _pack_id_pairs(*ids[bigrams.ids])
        contexts = context_keys.searchsorted(bigram_keys)
        is_context = (bigram_keys >= 0) & (
            np.append(context_keys, -1)[contexts] == bigram_keys
        )
        by_context = sums(contexts[is_context], counts[is_context], len(context_keys))
        vocab, (first, second) = NGrams.of_hashes(
            bigrams.words[bigrams.where(~is_context).ids]
        )
        successors = TrieLevel.of(second, np.bincount(first, minlength=len(vocab)))
        return cls(
            vocab,
            successors,
            _downcast_counts(counts[~is_context]),
            _downcast_counts(by_context),
        )

    def followed(
        self, contexts: np.ndarray, word_hashes: list[np.ndarray]
    ) -> np.ndarray:
        """Look up continuation counts of bigrams given as both context nodes (or -1) and hashes."""
        counts = _get_counts_or_zero(self.by_context, contexts)
        unmatched = np.flatnonzero(contexts < 0)
        ids = _lookup_word_ids(
            self.words, [hashes[unmatched] for hashes in word_hashes]
        )
        counts[unmatched] = _get_counts_or_zero(
            self.others, self.successors.children(*ids)
        )
        return counts


class WordShard(NamedTuple):
    """A shard's words with their ``counts`` and aggregates over the bigrams starting with each.

    ``total`` sums those bigrams' counts. ``once``, ``twice`` and ``more`` are the numbers of
    bigrams with a count of 1, 2 and 3+.
    """

    words: np.ndarray
    counts: np.ndarray
    total: np.ndarray
    once: np.ndarray
    twice: np.ndarray
    more: np.ndarray

    @classmethod
    def build(cls, unigrams: NGrams, *counts: np.ndarray) -> Self:
        """Build a shard from sorted, distinct unigrams and their count arrays."""
        return cls(unigrams.words, *map(_downcast_counts, counts))

    def terms(
        self, word_hashes: list[np.ndarray], discounts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each word hash's ``count``, context ``total`` and back-off mass (``freed``)."""
        (ids,) = _lookup_word_ids(self.words, word_hashes)
        count, total, *counts_of_counts = (
            _get_counts_or_zero(counts, ids) for counts in self[1:]
        )
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts[1:], counts_of_counts)
        )
        backoff_mass, total = np.where(total > 0, [backoff_mass, total], 1).astype(
            np.float32
        )
        return {"count": count, "total": total, "freed": backoff_mass}


def pair_terms(
    trigrams: TrigramShard,
    bigrams: BigramShard,
    asked: list[np.ndarray],
    discounts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Look up the Kneser-Ney terms for word pairs and the third words that follow them.

    ``asked`` holds the first, second and third word hashes, then the number of third words per
    pair. Returns each pair's discounted bigram count (``pair_kept``) and back-off weight
    (``freed``), and each third word's discounted trigram probability (``kept``).
    """
    *word_hashes, sizes = asked
    first, second, third = _lookup_word_ids(trigrams.trie.words, word_hashes)
    contexts = trigrams.trie.contexts.children(first, second)
    counts = bigrams.followed(contexts, word_hashes[:2])
    return {
        "pair_kept": (counts - discounts[counts.clip(0, 3)]).astype(np.float32),
        "freed": trigrams.freed(contexts),
        "kept": trigrams.kept(contexts.repeat(sizes), third),
    }


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate Chen-Goodman discounts for counts 0-3 from how many n-grams occur 1-4 times."""
    if counts_of_counts.all():
        base_discount = counts_of_counts[0] / (
            counts_of_counts[0] + 2 * counts_of_counts[1]
        )
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * base_discount
            * counts_of_counts[1:]
            / counts_of_counts[:-1]
        )
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.append(0, _DEFAULT_DISCOUNTS)


def write_shard(shard: tuple, uri: str) -> None:
    """Write a shard atomically as an uncompressed Arrow file."""
    arrays = [pa.ListArray.from_arrays([0, len(a)], a) for a in _flatten_arrays(shard)]
    batch = pa.record_batch(arrays, names=[str(i) for i in range(len(arrays))])
    filesystem, path = fs.FileSystem.from_uri(uri)
    tmp_path = f"{path}.draft-{uuid.uuid4().hex}"
    with (
        filesystem.open_output_stream(tmp_path) as sink,
        pa.ipc.new_file(sink, batch.schema) as writer,
    ):
        writer.write(batch)
    filesystem.move(tmp_path, path)


def open_shard[T](shard_type: type[T], uri: str) -> T:
    """Memory-map a shard file, or read it into memory if it is on a remote filesystem."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return _unflatten_arrays(
        shard_type, (column.values.to_numpy() for column in batch.columns)
    )


def _flatten_arrays(value: tuple | np.ndarray) -> Iterator[np.ndarray]:
    if isinstance(value, tuple):
        for field in value:
            yield from _flatten_arrays(field)
    else:
        yield value


def _unflatten_arrays(cls: type, arrays: Iterator[np.ndarray]) -> tuple | np.ndarray:
    if cls is np.ndarray:
        return next(arrays)
    return cls(
        *(
            _unflatten_arrays(field_type, arrays)
            for field_type in get_type_hints(cls).values()
        )
    )


def _lookup_word_ids(
    vocab: np.ndarray, word_hashes: list[np.ndarray]
) -> list[np.ndarray]:
    """Map the hashes at each n-gram position to shard-local ids, or -1 if out of vocabulary."""
    return list(map(pd.Index(vocab).get_indexer, word_hashes))


def _pack_id_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each id pair into an order-preserving int64 key, which is negative if either id is."""
    return first.astype(np.int64) << 32 | second


def _decode_sequence(sequence: EliasFano) -> np.ndarray:
    return sequence.at(np.arange(sequence.shape[0]))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _get_counts_or_zero(counts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    result = np.zeros(len(positions), np.int64)
    result[positions >= 0] = counts[positions[positions >= 0]]
    return result
