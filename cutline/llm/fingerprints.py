"""Document fingerprints using one-permutation MinHash, implemented as column expressions.

Each shingle is hashed once. The hash's high bits select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each
takes the first non-empty bin in its own random probe sequence. Only the lowest bits of each bin are
stored, and similarity estimates correct for the resulting collisions (Li and König, 2010).

Fingerprints are computed row by row, so no shuffle is needed.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.llm.columns import let, null_to_empty

# Number of probes per empty bin before falling back to ranking all non-empty bins.
_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """A fingerprint scheme with ``bins`` values of ``bits`` bits, packed into an array of longs.

    Shingles are sequences of ``shingle_words`` lowercased words. A shorter text forms a single
    shingle, as does a text with no words. Texts with no words match each other and no other text.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word")
        if self.bins.bit_count() != 1 or self.bits not in (2, 4, 8, 16, 32):
            raise ValueError(
                "bins must be a power of two, and bits one of 2, 4, 8, 16 and 32"
            )
        if self.bins * self.bits < 64:
            raise ValueError("A fingerprint needs at least 64 bits")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the entire ``text``, which must not be null."""
        minima = let(F.sort_array(self._shingle_hashes(text)), self._bin_minima)
        return let(minima, self._densified_and_packed)

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints."""
        lsb_mask = F.lit(sum(1 << bit for bit in range(0, 64, self.bits)))

        def count_mismatches(difference: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(difference, bit) for bit in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lsb_mask)
            )

        mismatches = F.zip_with(
            first, second, lambda a, b: count_mismatches(a.bitwiseXOR(b))
        )
        match_rate = 1 - F.aggregate(mismatches, F.lit(0), operator.add) / self.bins
        collision_rate = 2.0**-self.bits
        corrected = (match_rate - collision_rate) / (1 - collision_rate)
        return let(
            corrected, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate)
        )

    def _shingle_hashes(self, text: Column) -> Column:
        """Return one 63-bit hash per shingle."""

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                shingle = (
                    F.get(word_hashes, start + i) for i in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), *shingle), 1)

            last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

        words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
        return let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)

    def _bin(self, shingle_hash: Column) -> Column:
        return F.shiftright(shingle_hash, 64 - self.bins.bit_length()).cast("int")

    def _bins_since_previous(self, hashes: Column, position: Column) -> Column:
        previous_bin = F.coalesce(self._bin(F.get(hashes, position - 1)), F.lit(-1))
        return self._bin(F.get(hashes, position)) - previous_bin

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes, lambda _, i: self._bins_since_previous(sorted_hashes, i) > 0
        )

    def _densified_and_packed(self, minima: Column) -> Column:
        def pad_empty_bins(minimum: Column, position: Column) -> Column:
            empty_bins = self._bins_since_previous(minima, position) - 1
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), empty_bins), F.array(minimum)
            )

        bin_values = F.flatten(F.transform(minima, pad_empty_bins))
        return let(bin_values, lambda values: self._packed(values, minima))

    def _packed(self, bin_values: Column, minima: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bin(packed: Column, bin_id: Column) -> Column:
            value = F.coalesce(
                F.get(bin_values, bin_id), self._borrowed(bin_id, bin_values, minima)
            )
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def pack_long(first_bin: Column) -> Column:
            bin_ids = F.sequence(first_bin, first_bin + bins_per_long - 1)
            return F.aggregate(bin_ids, F.lit(0).cast("long"), append_bin)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack_long
        )

    def _borrowed(self, bin_id: Column, bin_values: Column, minima: Column) -> Column:
        """Return an empty bin's densified value. Its probe sequence is the same for all texts.

        The source bin's value is rehashed with ``bin_id``. Otherwise a single collision in the
        source bin's lowest bits would be repeated in every bin filled from it.
        """
        seed = F.lit(self.seed)
        probes = (
            F.get(
                bin_values,
                F.hash(seed, bin_id, F.lit(attempt)).bitwiseAND(self.bins - 1),
            )
            for attempt in range(_PROBES)
        )

        def with_rank(minimum: Column) -> Column:
            rank = F.xxhash64(seed, bin_id, self._bin(minimum))
            return F.struct(rank.alias("rank"), minimum.alias("minimum"))

        fallback = F.array_min(F.transform(minima, with_rank)).minimum
        return F.xxhash64(F.coalesce(*probes, fallback), bin_id)


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without truncation.

    All rows are preserved, and identical texts get identical fingerprints. Null text is treated as
    empty, no other column is read, and an existing ``fingerprint`` column is replaced.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(null_to_empty("text")))
