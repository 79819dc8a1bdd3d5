"""Score text quality with a compression-based classifier.

One zstandard dictionary is trained on good texts and one on bad texts. A text that resembles the
good examples compresses better with their dictionary. The savings per input byte are converted to
a probability by a logistic model, fitted on labeled texts held out from both dictionaries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.functions.batches import apply_batch_udf
from cutline.llm.columns import text_bytes
from cutline.llm.sampling import hash_sample
from cutline.sources.workspace import scratch_tables

THRESHOLD = 0.3

# Texts are compressed in chunks of this size. Without chunking, a long text would mostly
# back-reference itself, and the dictionaries would affect only its beginning.
_CHUNK_BYTES = 512

# Length smoothing constant: a text of this many bytes carries half the weight of a long one.
_SHORT_BYTES = 64

_COMPRESSION_LEVEL = 3

# Every nth example of each class is held out from dictionary training and used for calibration.
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries, and weights that map the difference in compressed size to log-odds."""

    good_dictionary: bytes
    bad_dictionary: bytes
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, good_texts: list[bytes], bad_texts: list[bytes], dictionary_bytes: int
    ) -> Self:
        """Train and calibrate the classifier. The examples must be in random order."""
        calibration, dictionaries = [], []
        for texts in (good_texts, bad_texts):
            calibration.append(texts[::_CALIBRATION_STRIDE])
            train_texts = [
                text for i, text in enumerate(texts) if i % _CALIBRATION_STRIDE
            ]
            dictionaries.append(_train_dictionary(train_texts, dictionary_bytes))
        features = _extract_features(*dictionaries, calibration[0] + calibration[1])
        return cls(*dictionaries, _fit_platt_scaling(features, *map(len, calibration)))

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each UTF-8 encoded text is good. Empty texts score 0."""
        texts = texts.to_pylist()
        features = _extract_features(self.good_dictionary, self.bad_dictionary, texts)
        return pa.array(
            _logistic(features, self.weights) * [bool(text) for text in texts]
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_bytes: int = 2**25,
    dictionary_bytes: int = 2**18,
) -> CompressionClassifier:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The training set is a hash-based sample of at most ``max_examples`` full texts, totaling at most
    ``max_bytes``. Texts are deduplicated and labeled by majority vote. Tied votes, empty texts,
    null ids and other label values are ignored. If either class has no examples, all texts get the
    same score.
    """
    digest = F.xxhash64(text_bytes()).alias("digest")
    valid_labels = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    candidates = (
        docs.select("doc_id", digest, F.length(text_bytes()).alias("bytes"))
        .where(F.col("bytes") > 0)
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("digest", "bytes")
        .agg(F.avg("quality").alias("good_share"))
        .where(F.col("good_share") != 0.5)
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sampled = hash_sample(materialize(candidates), "digest", max_examples).collect()
    label_by_digest, remaining_bytes = {}, max_bytes
    for candidate in sampled:
        if candidate.bytes <= remaining_bytes:
            label_by_digest[candidate.digest] = candidate.good_share > 0.5
            remaining_bytes -= candidate.bytes

    digests = pa.table({"digest": pa.array(list(label_by_digest), pa.int64())})
    digests_df = F.broadcast(docs.sparkSession.createDataFrame(digests))
    texts = docs.select(digest, text_bytes().alias("text")).join(
        digests_df, "digest", "left_semi"
    )
    examples = {True: [], False: []}
    for example in sorted(texts.distinct().collect()):
        examples[label_by_digest[example.digest]].append(bytes(example.text))
    return CompressionClassifier.fit(examples[True], examples[False], dictionary_bytes)


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the full ``text`` is good.

    The score depends only on the text, so duplicates get the same score. Null or empty text scores
    0. All rows are preserved, no shuffle is needed, and any existing ``score`` column is replaced.
    """
    score = apply_batch_udf(
        docs.sparkSession, classifier.scores, text_bytes(), "double"
    )
    return docs.withColumn("score", score)


def filter_by_quality_score(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents, unchanged, with a :func:`score_quality` of at least ``threshold``."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), classifier)
    return scored.where(F.col("score") >= threshold).select("row.*")


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split the text into chunks of nearly equal length."""
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return (
        text[i * len(text) // num_chunks : (i + 1) * len(text) // num_chunks]
        for i in range(num_chunks)
    )


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[:size]


def _compressed_sizes(dictionary: bytes, texts: Iterable[bytes]) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_into_chunks(text)))) for text in texts],
        np.float64,
    )


def _extract_features(
    good_dictionary: bytes, bad_dictionary: bytes, texts: list[bytes]
) -> np.ndarray:
    """Return per-text features: intercept, good-dictionary savings per byte, and inverse length."""
    bytes_saved = _compressed_sizes(bad_dictionary, texts) - _compressed_sizes(
        good_dictionary, texts
    )
    smoothed_lengths = np.array(
        [len(text) + _SHORT_BYTES for text in texts], np.float64
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            bytes_saved / smoothed_lengths,
            _SHORT_BYTES / smoothed_lengths,
        ]
    )


def _logistic(features: np.ndarray, weights: Iterable[float]) -> np.ndarray:
    # Sum column by column so that a row's score does not depend on the rest of its batch.
    log_odds = sum(weight * column for weight, column in zip(weights, features.T))
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(
    features: np.ndarray, num_good: int, num_bad: int
) -> tuple[float, ...]:
    """Fit logistic weights to ``num_good`` positive rows followed by ``num_bad`` negative rows.

    Targets are smoothed away from 0 and 1 (Platt, 1999), so weights stay finite on separable data.
    """
    weights = np.array([np.log((num_good + 1) / (num_bad + 1)), 0, 0])
    if not num_good or not num_bad:
        return tuple(weights.tolist())
    targets = np.repeat(
        [(num_good + 1) / (num_good + 2), 1 / (num_bad + 2)], [num_good, num_bad]
    )

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

    while True:
        scores = _logistic(features, weights)
        hessian = (features.T * (scores * (1 - scores))) @ features
        newton_step = np.linalg.lstsq(
            hessian, features.T @ (scores - targets), rcond=1e-12
        )[0]
        best_weights = min((weights - newton_step / 2**i for i in range(10)), key=loss)
        if loss(best_weights) > loss(weights) - 1e-9:
            return tuple(weights.tolist())
        weights = best_weights
