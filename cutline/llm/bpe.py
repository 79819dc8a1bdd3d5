"""Encode text to byte-level BPE token ids and decode token ids back to text.

Each task processes its partition in blocks. It deduplicates a block's words, applies BPE merges to
all of them at once using the pair index in :mod:`cutline.llm.merges`, and expands the result into
token ids for each text. The ``tokenizers`` library is used only for normalisation and
pre-tokenization, so its Unicode tables define word boundaries. Decoding is a column expression.
Neither direction requires a shuffle.
"""

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain, count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cutline.functions.batches import apply_batch_udf
from cutline.llm.columns import array_literal, null_to_empty
from cutline.llm.merges import MergeTable
from cutline.sources.files import SharedPath

# Maximum vocabulary size, capped because the vocabulary is sent to every task.
MAX_VOCABULARY = 2**20

# Bytes of text per BPE merge block, and per chunk when splitting text or expanding token ids.
_BLOCK_BYTES = 2**24
_PART_BYTES = 2**20

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_IN_WIDE_SPACES = [0x80, 0x81, 0x9A, 0xC2]

_SPACING_PROBE = " It's  a\tb, \n\n1 23 é ! ?\nz "

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
_BYTE_OF = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(256 + i): byte for i, byte in enumerate(_HIDDEN_BYTES)
}


class Vocabulary:
    """A byte-level BPE tokenizer defined in the JSON format of the ``tokenizers`` library.

    Truncation, padding and post-processing settings are ignored. Options that this encoder cannot
    reproduce correctly raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        # Each character has a mid-word and an end-of-word id. Each added token is represented by
        # its own placeholder character.
        self._letter_of = {token: chr(0x200 + i) for i, token in enumerate(self._added)}
        self._letter_ids = np.zeros((0x200 + len(self._added), 2), np.int32)
        for char in _BYTE_OF:
            self._letter_ids[ord(char)] = vocab[char], vocab[char + suffix]
        for token, char in self._letter_of.items():
            self._letter_ids[ord(char)] = self._added[token]

        self.decodes_to_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self._id_type = pa.from_numpy_dtype(np.min_scalar_type(max(id_to_token)))

        phrases = _split_phrases(pa.array([_SPACING_PROBE])).values.to_pylist()
        probe_words = [word for phrase in phrases for word in self._words(phrase)]
        if probe_words != self._words(_SPACING_PROBE) or set(
            "".join(probe_words)
        ) - set(_BYTE_OF):
            raise ValueError(
                "The tokenizer must split texts into bytes and words that span no gap"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a tokenizer file from any file system that Spark is configured to access."""
        return cls(SharedPath(spark, path).read_bytes().decode())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        blocks = map(self._encode_block, _split_into_blocks(texts, _BLOCK_BYTES))
        chunks = [pa.array([], pa.list_(self._id_type)), *chain.from_iterable(blocks)]
        lengths = np.concatenate([[0], *(chunk.value_lengths() for chunk in chunks)])
        ids = np.concatenate([chunk.values for chunk in chunks], dtype=np.int32)
        # Workers are reused across tasks and would otherwise retain the memory used by the blocks.
        chunks.clear()
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(np.cumsum(lengths), ids)

    def _encode_block(self, texts: pa.Array) -> list[pa.ListArray]:
        phrases, chunks = _dictionary_encode_phrases(texts)
        symbols, offsets, words_per_phrase = self._distinct_words(phrases)
        ids, offsets = self._merges.apply(symbols, offsets)
        ids_per_word = pa.ListArray.from_arrays(offsets, pa.array(ids, self._id_type))
        ids_per_phrase = _expand_to_token_ids(words_per_phrase, ids_per_word)
        return [
            _expand_to_token_ids(phrases_per_text, ids_per_phrase)
            for phrases_per_text in chunks
        ]

    def _distinct_words(
        self, phrases: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Deduplicate the words in ``phrases``.

        Returns their flattened symbol ids, the word offsets, and each phrase's word indices.
        """
        words, words_per_phrase = _dictionary_encode(
            self._words(phrase.as_py()) for phrase in phrases
        )
        offsets = np.append(0, np.cumsum([len(word) for word in words], dtype=np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._letter_ids[code_points, 0]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._letter_ids[code_points[word_ends], 1]
        return symbols, offsets, words_per_phrase

    def _words(self, phrase: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(phrase):
            if part in self._added:
                words.append(self._letter_of[part])
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without truncation.

    No special tokens are added, but those already in the text are encoded. Null or empty text
    yields an empty array. All rows are preserved, and an existing ``ids`` column is replaced.
    """
    text = F.make_valid_utf8(null_to_empty("text"))
    ids = apply_batch_udf(docs.sparkSession, vocabulary.encode, text, "array<int>")
    return docs.withColumn("ids", ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, a null array yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    All rows are preserved, and an existing ``decoded`` column is replaced.
    """

    def join_tokens(tokens: list[str | None], separator: str) -> Column:
        lookup = array_literal(tokens, "string")
        return F.concat_ws(
            separator, F.transform("ids", lambda token_id: F.get(lookup, token_id))
        )

    if not vocabulary.decodes_to_bytes:
        return encoded.withColumn("decoded", join_tokens(vocabulary.tokens, " "))
    hex_text = join_tokens(
        [token and _token_to_bytes(token).hex() for token in vocabulary.tokens], ""
    )
    return encoded.withColumn(
        "decoded", F.make_valid_utf8(F.unhex(hex_text).cast("string"))
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or not config["pre_tokenizer"]:
        raise ValueError("The tokenizer must be BPE with a pre-tokenizer")
    if not _BYTE_OF.keys() <= model["vocab"].keys() or (
        decoder and decoder["type"] != "ByteLevel"
    ):
        raise ValueError("The tokenizer must be byte-level")
    if len(model["vocab"]) > MAX_VOCABULARY:
        raise ValueError(f"The tokenizer may have at most {MAX_VOCABULARY} tokens")
    options = [
        (model, name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        if re.search(r"\S[ \n]", token["content"]):
            raise ValueError(
                f"The tokenizer's added token {token['content']!r} spans a gap"
            )
        options += [(token, name) for name in ("single_word", "lstrip", "rstrip")]
        options += [(token, "normalized")] if config["normalizer"] else []
    for section, name in options:
        if section.get(name):
            raise ValueError(f"The tokenizer option {name} is not supported")


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_BYTE_OF.get, token))
        if set(token) <= _BYTE_OF.keys()
        else token.encode()
    )


def _split_into_blocks(texts: pa.Array, size: int) -> list[pa.Array]:
    """Split ``texts`` into contiguous blocks of about ``size`` bytes."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // size
    bounds = [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(texts)]
    return [texts[start:stop] for start, stop in pairwise(bounds) if stop > start]


def _dictionary_encode_phrases(texts: pa.Array) -> tuple[pa.Array, list[pa.ListArray]]:
    """Dictionary-encode the output of :func:`_split_phrases`.

    Returns the distinct phrases and, for each chunk, the phrase indices of its texts.
    """
    chunks = [_split_phrases(chunk) for chunk in _split_into_blocks(texts, _PART_BYTES)]
    encoded = (
        pa.chunked_array([chunk.values for chunk in chunks]).dictionary_encode().chunks
    )
    indices = [
        pa.ListArray.from_arrays(chunk.offsets, enc.indices)
        for chunk, enc in zip(chunks, encoded)
    ]
    return encoded[-1].dictionary, indices


def _split_phrases(texts: pa.Array) -> pa.ListArray:
    """Split each text where a space or line feed follows a visible character.

    No word crosses these boundaries.
    """
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    text_starts = offsets - offsets[0]
    content = content[offsets[0] : offsets[-1]]
    data = np.frombuffer(content, np.uint8)
    separators = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last = data[separators - 1]
    second_last = data[separators - 2]
    is_visible = np.where(
        last < 0x80, last > ord(" "), ~np.isin(second_last, _IN_WIDE_SPACES)
    )
    bounds = np.sort(
        np.concatenate([separators[is_visible], text_starts]).astype(np.int32)
    )
    phrases = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), content
    )
    return pa.ListArray.from_arrays(bounds.searchsorted(text_starts), phrases)


def _dictionary_encode(lists: Iterable[list[str]]) -> tuple[list[str], pa.ListArray]:
    """Return the distinct strings in ``lists``, and each list as indices into those strings."""
    dictionary = defaultdict(count().__next__)
    indices, offsets = array("i"), [0]
    for strings in lists:
        indices.extend(map(dictionary.__getitem__, strings))
        offsets.append(len(indices))
    return list(dictionary), pa.ListArray.from_arrays(offsets, np.asarray(indices))


def _expand_to_token_ids(
    indices: pa.ListArray, token_ids: pa.ListArray
) -> pa.ListArray:
    """Look up each index in ``token_ids`` and concatenate the results within each list."""
    expanded = token_ids.take(indices.values)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(indices.offsets), expanded.values
    )
