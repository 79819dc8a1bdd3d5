"""Hamming-distance similarity search over binary codes, using multi-index hashing.

Each code is split into segments, and each segment is the key of one hash table. Two similar codes
must nearly match in at least one segment, so it suffices to probe a small Hamming ball in each
table and then verify the candidates' full distance (Norouzi, Punjani and Fleet, 2012).

The probes of a ball are divided into probe groups (``sheet``), each with its own replica of the
table. A replica is hash-partitioned into *cells* on the key bits that its probes never flip, so all
lookups are local to a cell. Oversized cells are salted into slices, and each pair of slices is
compared in its own *tile*. This bounds the rows per task under any skew without losing matches.

The caller can assign rows that are already known to be connected to a *clique*. Pairs within a
clique are skipped, as are tiles whose slices are both dedicated to it, so a clique's cost is linear
in its size.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.llm.columns import array_literal

# The grouping key of a tile, in addition to the caller's blocking columns.
TILE_COLUMNS = ("sheet", "cell", "low_slice", "high_slice")

WORD_BITS = 64
SLICE_ROWS = 8192
NO_CLIQUE = -1

# Batch size for key lookups and candidate verification.
_BATCH = 2**18

# Minimum ratio of slice size to average cell size, so that few cells need salting.
_CELLS_PER_SLICE = 4


class _Segment(NamedTuple):
    word: int
    bits: range
    radius: int

    def keys(self, codes: np.ndarray) -> np.ndarray:
        return codes[self.word] & np.uint64(_bit_mask(self.bits))


class _ProbeGroup(NamedTuple):
    """XOR masks probed together (``flips``) and the segment bits they never flip (``steady``)."""

    segment: int
    flips: np.ndarray
    steady: np.uint64


@dataclass(frozen=True)
class MultiIndex:
    """An index that finds all pairs within Hamming distance ``radius``, and some beyond it.

    A code is an array of longs of length ``words``. Longer segments need more lookups but produce
    fewer false candidates, which suits larger datasets.
    """

    segments: int
    radius: int
    slice_rows: int = SLICE_ROWS
    words: int = 1

    def __post_init__(self):
        if (
            not 0 < 2 * self.words <= self.segments <= self.bits
            or self.segments % self.words
        ):
            raise ValueError(
                "An index needs the same number of segments, 2 to 64, in each word"
            )
        if self.radius < 0:
            raise ValueError("An index needs a radius of at least 0")

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return WORD_BITS * self.words

    def tiles(
        self,
        codes: DataFrame,
        max_group_rows: int,
        materialize: Callable[[DataFrame], DataFrame],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Assign rows with a unique ``node``, a ``code`` and an optional ``clique`` to tiles.

        Rows are only compared if they match on the non-null blocking columns ``within``, which
        together with :data:`TILE_COLUMNS` identify a tile. ``max_group_rows`` is the size of the
        largest such group; it sets the number of cells but does not affect the matches.
        ``materialize`` persists the small table of slice counts for salted cells.
        """
        cell_bits = math.ceil(
            math.log2(max(max_group_rows * _CELLS_PER_SLICE / self.slice_rows, 1))
        )
        if "clique" not in codes.columns:
            codes = codes.withColumn("clique", F.lit(NO_CLIQUE))
        assigned_df = self._in_cells(codes, cell_bits)
        cell_key = [*within, "sheet", "cell"]
        num_mixed = F.nvl("mixed", F.lit(1))
        num_pure = F.zeroifnull("pure")
        in_main_clique = F.col("clique") == F.col("main_clique")
        node_hash = F.xxhash64("node")
        slice_id = F.when(
            in_main_clique, num_mixed + F.pmod(node_hash, num_pure)
        ).otherwise(F.pmod(node_hash, num_mixed))
        num_partners = F.when(in_main_clique, num_mixed).otherwise(num_mixed + num_pure)
        return (
            assigned_df.join(
                materialize(self._slices(assigned_df, cell_key)), cell_key, "left"
            )
            .where(num_partners > 0)
            .withColumns({"slice": slice_id, "cell_bits": F.lit(cell_bits)})
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
            .withColumn("low_slice", F.least("slice", "partner"))
            .withColumn("high_slice", F.greatest("slice", "partner"))
            .drop("main_clique", "mixed", "pure", "partner")
        )

    def matches(
        self, tile: pa.Table, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a tile's pairs within ``max_distance`` bits as bounded batches of row indices.

        Each pair is emitted only once across all tiles, by the first table that finds it.
        """
        layout, (tile_info,) = (
            self._layout(),
            tile.select([*TILE_COLUMNS, "cell_bits"])[:1].to_pylist(),
        )
        probe_group = _build_probe_groups(layout, tile_info["cell_bits"])[
            tile_info["sheet"]
        ]
        *prior_segments, segment = layout[: probe_group.segment + 1]
        words = tile["code"].combine_chunks().flatten().to_numpy().view(np.uint64)
        codes = words.reshape(-1, self.words).T.copy()
        nodes, slices, cliques = (
            tile[name].to_numpy() for name in ("node", "slice", "clique")
        )
        keys = segment.keys(codes)
        low = tile_info["low_slice"]
        high = tile_info["high_slice"]
        for slice_pair in {(low, high), (high, low)}:
            probes, entries = (
                np.flatnonzero(slices == slice_id) for slice_id in slice_pair
            )
            for probe, entry in _iter_candidate_pairs(
                keys, probes, entries, probe_group.flips
            ):
                diff_bits = codes.take(probe, axis=1) ^ codes.take(entry, axis=1)
                match_idx = np.flatnonzero(
                    np.bitwise_count(diff_bits).sum(axis=0) <= max_distance
                )
                probe = probe[match_idx]
                entry = entry[match_idx]
                diff_bits = diff_bits[:, match_idx]
                is_new = (keys[probe] != keys[entry]) | (nodes[probe] > nodes[entry])
                is_new &= (cliques[probe] != cliques[entry]) | (
                    cliques[probe] == NO_CLIQUE
                )
                for prior in prior_segments:
                    is_new &= np.bitwise_count(prior.keys(diff_bits)) > prior.radius
                yield probe[is_new], entry[is_new]

    def _layout(self) -> tuple[_Segment, ...]:
        """Return segments with radii such that any pair within ``radius`` matches at least one."""
        layout, per_word = [], self.segments // self.words
        for segment_id in range(min(self.segments, self.radius + 1)):
            word, position = divmod(segment_id, per_word)
            bits = range(
                *(
                    math.ceil(WORD_BITS * bound / per_word)
                    for bound in (position, position + 1)
                )
            )
            layout.append(
                _Segment(word, bits, (self.radius - segment_id) // self.segments)
            )
        return tuple(layout)

    def _slices(self, assigned_df: DataFrame, cell_key: list[str]) -> DataFrame:
        """Count slices per salted cell: ``pure`` for its largest clique, ``mixed`` for the rest."""
        main_clique = F.max(
            F.when(F.col("clique") != NO_CLIQUE, F.struct("count", "clique"))
        )
        clique_sizes = (
            assigned_df.groupBy(*cell_key, "clique").count().groupBy(cell_key)
        )
        main_clique_size = F.zeroifnull(main_clique["count"])
        slice_counts = clique_sizes.agg(
            main_clique.clique.alias("main_clique"),
            F.ceil(main_clique_size / self.slice_rows).alias("pure"),
            F.ceil((F.sum("count") - main_clique_size) / self.slice_rows).alias(
                "mixed"
            ),
        )
        return slice_counts.where((F.col("mixed") > 1) | (F.col("pure") > 0))

    def _in_cells(self, codes: DataFrame, cell_bits: int) -> DataFrame:
        """Replicate each row per probe group (``sheet``) and hash it to a ``cell``."""
        layout = self._layout()
        probe_groups = [
            {
                "sheet": group_id,
                "word": layout[segment].word,
                "steady": int(fixed_mask.view(np.int64)),
            }
            for group_id, (segment, _, fixed_mask) in enumerate(
                _build_probe_groups(layout, cell_bits)
            )
        ]
        groups_array = array_literal(
            probe_groups, "struct<sheet: int, word: int, steady: long>"
        )
        cell_hash = F.xxhash64(F.get("code", F.col("word")).bitwiseAND(F.col("steady")))
        return (
            codes.select("*", F.inline(groups_array))
            .withColumn("cell", F.pmod(cell_hash, 2**cell_bits))
            .drop("word", "steady")
        )


@cache
def _build_probe_groups(
    layout: tuple[_Segment, ...], cell_bits: int
) -> list[_ProbeGroup]:
    """Partition the XOR masks into groups that leave ``cell_bits`` bits fixed where possible.

    Each segment is split into parts. A mask touches at most ``radius`` parts, so there is one group
    per combination of that many parts.
    """
    probe_groups = []
    for segment_id, (_, bits, radius) in enumerate(layout):
        max_part_bits = max((len(bits) - cell_bits) // max(radius, 1), 1)
        num_parts = math.ceil(len(bits) / max_part_bits)
        part_masks = [_bit_mask(bits[start::num_parts]) for start in range(num_parts)]
        hamming_ball = [
            _bit_mask(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        flips = np.array(hamming_ball, np.uint64)
        for flipped_parts in combinations(part_masks, min(radius, num_parts)):
            fixed_mask = np.uint64(_bit_mask(bits) - sum(flipped_parts))
            probe_groups.append(
                _ProbeGroup(segment_id, flips[flips & fixed_mask == 0], fixed_mask)
            )
            flips = flips[flips & fixed_mask != 0]
    return probe_groups


def _bit_mask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _iter_candidate_pairs(
    keys: np.ndarray, probes: np.ndarray, entries: np.ndarray, flips: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs whose keys differ by a mask in ``flips``, with entry key <= probe key."""
    entries = entries[np.argsort(keys[entries])]
    sorted_keys = keys[entries]
    for probe_batch in np.array_split(probes, len(probes) * len(flips) // _BATCH + 1):
        lookup_keys = keys[probe_batch, None] ^ flips
        is_ordered = lookup_keys <= keys[probe_batch, None]
        probe_idx = probe_batch[is_ordered.nonzero()[0]]
        lookup_keys = lookup_keys[is_ordered]
        starts = sorted_keys.searchsorted(lookup_keys)
        counts = sorted_keys.searchsorted(lookup_keys, "right") - starts
        hits = np.flatnonzero(counts)
        for batch in np.split(
            hits, np.flatnonzero(np.diff(np.cumsum(counts[hits]) // _BATCH)) + 1
        ):
            sizes = counts[batch]
            offsets = (starts[batch] - (np.cumsum(sizes) - sizes)).repeat(sizes)
            yield probe_idx[batch].repeat(sizes), entries[
                np.arange(len(offsets)) + offsets
            ]
