"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

All patterns are packed into one bit vector that spans as many 64-bit words as needed. A pattern has
a start bit and one bit per character, which is set while the pattern matches up to that character.
Each input character costs one shift and two masks per word (Baeza-Yates and Gonnet, 1992).
"""

import re
from collections.abc import Sequence

import numpy as np

from cutline.functions.batches import chunk_by_size

# Memory limit for the transition masks, which are sent to every task.
MAX_MASK_BYTES = 2**28

# Batch size limit, measured as the total number of characters and state words of the texts.
_CELLS = 2**19

_ONE, _LAST_BIT = np.uint64(1), np.uint64(63)


class GlobAutomaton:
    """A matcher for glob patterns, each of which must match the entire text.

    ``?`` matches one character other than a slash, ``*`` any sequence without a slash, and ``**``
    any sequence, including slashes.
    """

    def __init__(self, patterns: Sequence[str]):
        alphabet = sorted({"/", *"".join(patterns)})
        self._code_points = np.array([ord(char) for char in alphabet], np.uint32)
        tokenised = [re.findall(r"\*+|.", pattern, re.DOTALL) for pattern in patterns]
        widths = [1 + len(pattern.replace("*", "")) for pattern in patterns]
        self._ends = np.cumsum(widths, dtype=np.int64) - 1

        # The masks have one row per alphabet character, plus a final row for all other characters.
        shape = len(alphabet) + 1, sum(widths) // 64 + 1
        if 2 * 8 * shape[0] * shape[1] > MAX_MASK_BYTES:
            raise ValueError(
                "Too many patterns for one automaton; apply them in several lists"
            )
        self._advance = np.zeros(shape, np.uint64)
        self._stay = np.zeros(shape, np.uint64)
        self._start = np.zeros(shape[1], np.uint64)
        self._accept = np.zeros(shape[1], np.uint64)

        mask_rows = {char: row for row, char in enumerate(alphabet)}
        mask_rows["?"] = mask_rows["*"] = np.arange(shape[0]) != mask_rows["/"]
        bit = 0
        for tokens in tokenised:
            self._start[bit // 64] |= _bit_mask(bit)
            for token in tokens:
                if token.startswith("*"):
                    self._stay[
                        mask_rows.get(token, slice(None)), bit // 64
                    ] |= _bit_mask(bit)
                else:
                    bit += 1
                    self._advance[mask_rows[token], bit // 64] |= _bit_mask(bit)
            self._accept[bit // 64] |= _bit_mask(bit)
            bit += 1

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        batches = chunk_by_size(
            texts, lambda text: len(text) + len(self._start), _CELLS
        )
        matches = (self._first_accepted(self._final_states(batch)) for batch in batches)
        return np.concatenate([np.empty(0, np.int64), *matches])

    def _final_states(self, texts: list[str]) -> np.ndarray:
        """Scan all texts in lockstep, sorted longest first so the active ones form a prefix."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        char_ids = self._code_points.searchsorted(code_points)
        in_alphabet = self._code_points.take(char_ids, mode="clip") == code_points
        char_ids[~in_alphabet] = len(self._code_points)

        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths)
        starts = (np.cumsum(lengths) - lengths)[order]
        active_counts = (-lengths[order]).searchsorted(-np.arange(lengths.max()))
        states = np.tile(self._start, (len(texts), 1))
        for position, count in enumerate(active_counts):
            char_id = char_ids[starts[:count] + position]
            state = states[:count]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _LAST_BIT
            states[:count] = (
                shifted & self._advance[char_id] | state & self._stay[char_id]
            )
        return states[np.argsort(order)]

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        first_word = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(accepted)), first_word]
        bit = 64 * first_word + np.bitwise_count(~word & (word - _ONE))
        return np.where(word != 0, self._ends.searchsorted(bit), -1)


def _bit_mask(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)
