"""Distributed training of a trigram language model on a full corpus, and text scoring.

The model grows with the corpus and is never collected. It is stored as a folder of trigram, bigram
and unigram shards (:mod:`cutline.llm.trie`), each built by one task and memory-mapped by others.

In training, tasks count trigrams per block of texts, and Spark shuffles the counts by shard. Bigram
and unigram counts are then aggregated across shards in the same way. In scoring, each block sends
lookup requests for its distinct n-grams, and Spark cogroups the responses with the block's texts.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cutline.functions.batches import map_batches, chunk_by_size
from cutline.llm.columns import quoted, row_hash, text_bytes
from cutline.llm.ngrams import (
    POSITION_COLUMNS,
    NGrams,
    group_by_shard,
    dense_rank_pairs,
    runs,
    sums,
)
from cutline.llm.trie import (
    BigramShard,
    TrigramCounts,
    TrigramShard,
    WordShard,
    estimate_discounts,
    open_shard,
    pair_terms,
    write_shard,
)
from cutline.sources.files import SharedPath
from cutline.sources.workspace import (
    union_incrementally,
    releasing_shuffles,
    scratch_folder,
    session_folder,
)

# Number of tokens or n-grams that a task processes at a time.
BLOCK_TOKENS = 2**20

# Larger inputs are shuffled in sequential passes (waves), each freeing its disk space for the next.
WAVE_TOKENS = 2**23
_TRAINING_WAVES, _SCORING_WAVES = 2, 6

# Typical bytes per word, including the space. Only used to size the partitioning.
_TOKEN_BYTES = 6

_SUMMARY_FILE = "model.json"
_ASKED = dict.fromkeys(POSITION_COLUMNS, pa.int64()) | {"sizes": pa.int32()}
_TERMS = dict.fromkeys(["kept", "pair_kept", "freed", "total"], pa.float32())
_TERMS |= {"count": pa.int64()}
_KEYS = "block long, length long, shard long"
_QUESTIONS = f"{_KEYS}, first array<long>, second array<long>, third array<long>, sizes array<int>"
_ANSWERS = (
    f"{_KEYS}, kept array<float>, pair_kept array<float>, freed array<float>, "
    "total array<float>, count array<long>"
)
_SCORES = (
    StructType()
    .add("n_tokens", "long")
    .add("n_known", "long")
    .add("base_score", "double")
    .add("score", "double")
)

type Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Shards:
    """Shard storage under the ``folder`` URI, with ``shards`` files per shard type."""

    folder: str
    shards: int

    def open[T](self, kind: type[T], number: int) -> T:
        """Open the shard with the given type and number."""
        return open_shard(kind, self._uri(kind, number))

    def write(self, shard: tuple, number: int) -> None:
        """Write a shard under the given number."""
        write_shard(shard, self._uri(type(shard), number))

    def _uri(self, kind: type, number: int) -> str:
        return f"{self.folder}/{kind.__name__}-{number:08}.arrow"


@dataclass(frozen=True)
class LanguageModel(Shards):
    """A sharded trigram model with its total and distinct token counts and bigram discounts."""

    tokens: int
    distinct: int
    discounts: list[float]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved in ``folder`` by a completed training run."""
        model_path = SharedPath(spark, unquote(folder))
        return cls(
            **json.loads((model_path / _SUMMARY_FILE).read_bytes())
            | {"folder": model_path.uri()}
        )

    def answers(self, requests: Batches) -> Iterator[pa.RecordBatch]:
        """Yield a row of probability terms per request row. Fastest on input sorted by shard."""
        for (length, number), parts in _iter_key_groups(requests, "length", "shard"):
            if length == 1:
                request_cols, lookup_terms = ["first"], self.open(
                    WordShard, number
                ).terms
            else:
                shards = self.open(TrigramShard, number), self.open(BigramShard, number)
                request_cols, lookup_terms = _ASKED, partial(pair_terms, *shards)
            for batch in _coalesce_into_blocks(parts, POSITION_COLUMNS[length - 1]):
                terms = lookup_terms(
                    [_flatten_to_numpy(batch[name]) for name in request_cols],
                    np.array(self.discounts),
                )
                responses = batch.select(["block", "length", "shard"])
                for name, dtype in _TERMS.items():
                    column = pa.nulls(len(batch), pa.list_(dtype))
                    if name in terms:
                        sizes = batch[
                            "third" if name == "kept" else "first"
                        ].value_lengths()
                        offsets = np.append(0, np.cumsum(sizes))
                        column = pa.ListArray.from_arrays(offsets, terms[name])
                    responses = responses.append_column(name, column)
                yield responses


class Questions:
    """The deduplicated word, pair and trigram lookups needed to score a batch of trigrams.

    Each pair is requested once, as both a bigram and a context, together with its successor words.
    """

    def __init__(self, model: LanguageModel, trigrams: NGrams):
        self.model = model
        self.words = trigrams.unigrams()
        self.pairs, context_ids, self.bigram_of = trigrams.pairs()
        self.contexts, self.third, self.trigram_of = dense_rank_pairs(
            context_ids, trigrams.ids[2]
        )
        self.word_shards = self.words.shard_numbers(model.shards)
        self.pair_shards = self.pairs.shard_numbers(model.shards)

    def rows(self, block: int) -> Iterator[pa.RecordBatch]:
        """Yield requests per shard: a row of words (``length`` 1), one of pairs and successors."""
        words, (first, second) = self.pairs
        sizes = np.bincount(self.contexts, minlength=len(first)).astype(np.int32)
        pairs = group_by_shard(
            self.pair_shards, first=words[first], second=words[second], sizes=sizes
        )
        order = np.argsort(self.pair_shards[self.contexts], kind="stable")
        offsets = np.append(0, np.cumsum(_flatten_to_numpy(pairs["sizes"])))[
            pairs["sizes"].offsets
        ]
        third = pa.ListArray.from_arrays(offsets, words[self.third[order]])
        requests = {
            1: group_by_shard(self.word_shards, first=words),
            3: pairs.append_column("third", third),
        }
        for length, batch in requests.items():
            keys = [np.full(len(batch), key, np.int64) for key in (block, length)]
            arrays = [
                (
                    batch[name]
                    if name in batch.schema.names
                    else pa.nulls(len(batch), pa.list_(dtype))
                )
                for name, dtype in _ASKED.items()
            ]
            names = ["block", "length", "shard", *_ASKED]
            yield pa.record_batch([*keys, batch["shard"], *arrays], names=names)

    def results(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each last word's in-vocabulary flag and unigram and trigram log10 probability."""
        responses = responses.sort_by([("length", "ascending"), ("shard", "ascending")])
        split = np.count_nonzero(responses["length"].to_numpy() == 1)
        word_rows = responses[:split]
        pair_rows = responses[split:]
        count, total, backoff = self._terms(
            word_rows, self.word_shards, "count", "total", "freed"
        )
        # Additive smoothing: add 0.5 to every count, including the out-of-vocabulary token's.
        unigram_prob = (count + 0.5) / (
            self.model.tokens + 0.5 * (self.model.distinct + 1)
        )
        previous, last = self.pairs.ids
        discounted, pair_backoff = self._terms(
            pair_rows, self.pair_shards, "pair_kept", "freed"
        )
        bigram_prob = (discounted + backoff[previous] * unigram_prob[last]) / total[
            previous
        ]
        (discounted,) = self._terms(pair_rows, self.pair_shards[self.contexts], "kept")
        discounted = discounted[self.trigram_of]
        backoff = pair_backoff[self.contexts][self.trigram_of]
        trigram_prob = discounted + backoff * bigram_prob[self.bigram_of]
        word_ids = last[self.bigram_of]
        return (
            (count > 0)[word_ids],
            np.log10(unigram_prob)[word_ids],
            np.log10(trigram_prob),
        )

    @staticmethod
    def _terms(
        responses: pa.Table, shard_numbers: np.ndarray, *names: str
    ) -> Iterator[np.ndarray]:
        order = np.argsort(shard_numbers, kind="stable")
        for name in names:
            values = _flatten_to_numpy(responses[name].combine_chunks())
            terms = np.empty_like(values)
            terms[order] = values
            yield terms


def train_language_model(
    docs: DataFrame, folder: str | None = None, *, shard_tokens: int = 2**20
) -> LanguageModel:
    """Train a trigram model on all tokens in ``text``, without merging words or pruning n-grams.

    The model is written to a new subfolder of ``folder``, which :meth:`LanguageModel.load` can
    reopen, or by default to a temporary folder that lasts as long as the Spark application. Either
    must be mounted on the executors or be on a filesystem PyArrow can access. Each shard holds the
    n-grams of about ``shard_tokens`` tokens. All estimates are corpus-wide, regardless of sharding.

    Duplicate rows are all counted. A null text is treated as empty and contributes only an
    end-of-text token. No other column is read.
    """
    spark = docs.sparkSession
    texts = docs.select(text_bytes().alias("text"))
    model_dir = (
        session_folder(spark, "ngrams")
        if folder is None
        else f"{folder}/ngrams-{uuid4().hex}"
    )
    estimated_tokens = _estimate_token_count(texts)
    shards = estimated_tokens // shard_tokens + 1
    waves = min(estimated_tokens // WAVE_TOKENS + 1, _TRAINING_WAVES)
    with releasing_shuffles(spark), scratch_folder(spark, "trigrams") as scratch_dir:
        model_path = SharedPath(spark, model_dir)
        scratch_path = SharedPath(spark, scratch_dir)
        model_path.make_folder()
        scratch_path.make_folder()
        final = Shards(model_path.uri(), shards)
        staging = Shards(scratch_path.uri(), shards)

        def count_trigrams(wave: slice) -> DataFrame:
            emit_counts = partial(_trigram_rows, shards, wave=wave)
            return map_batches(
                texts, emit_counts, _build_shard_schema(*POSITION_COLUMNS, "n")
            )

        def count_bigrams(wave: slice) -> DataFrame:
            return _map_shards(
                spark,
                shards,
                partial(_bigram_rows, staging, wave),
                *POSITION_COLUMNS[:2],
                "n",
            )

        def count_words(wave: slice) -> DataFrame:
            emit_counts = partial(_word_rows, staging, final, wave)
            return _map_shards(
                spark, shards, emit_counts, POSITION_COLUMNS[0], *WordShard._fields[1:]
            )

        _, _, trigram_discounts = _build_shards_in_waves(
            count_trigrams, TrigramCounts, staging, waves
        )
        _, _, bigram_discounts = _build_shards_in_waves(
            count_bigrams, BigramShard, final, waves, tries=staging
        )
        num_tokens, vocab_size, _ = _build_shards_in_waves(
            count_words, WordShard, final, waves=1
        )
        _map_shards(
            spark, shards, partial(_discount, staging, final, trigram_discounts)
        ).count()
    model = LanguageModel(
        final.folder, shards, num_tokens, vocab_size, bigram_discounts.tolist()
    )
    if folder is not None:
        (model_path / _SUMMARY_FILE).write_bytes(json.dumps(asdict(model)).encode())
    return model


def score_texts(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row's full ``text`` and return the ``keep`` columns with the scores.

    ``score`` is the text's log10 probability, and ``base_score`` is its unigram equivalent.
    ``n_tokens`` counts the words plus the end-of-text token, and ``n_known`` those seen in training.

    ``docs`` is scanned once to estimate its size and once per wave, so materialize it first if it
    is expensive or non-deterministic. Multiple waves run eagerly and write to a temporary table.

    All rows are preserved regardless of id, and a null text is treated as empty. A model trained on
    an empty corpus scores every text 0. Columns outside ``keep`` may have any name.
    """
    passthrough_cols = {f"kept{i}": quoted(name) for i, name in enumerate(keep)}
    input_df = docs.select(*passthrough_cols.values(), text_bytes()).toDF(
        *passthrough_cols, "text"
    )
    schema = StructType([*input_df.drop("text").schema.toNullable(), *_SCORES])
    estimated_tokens = _estimate_token_count(input_df)
    blocks = estimated_tokens // BLOCK_TOKENS + 1
    waves = min(estimated_tokens // WAVE_TOKENS + 1, _SCORING_WAVES)
    block_hash = F.xxhash64(
        "text", *(row_hash(F.col(name)) for name in passthrough_cols)
    )
    input_df = input_df.withColumn("block", F.pmod(block_hash, F.lit(blocks)))
    # Salt the partition key so that several tasks serve each shard when blocks outnumber shards.
    salt = F.floor(F.col("block") / (waves * model.shards))

    def score_wave(wave: int) -> DataFrame:
        texts = (
            input_df.where(F.col("block") % waves == wave)
            .repartition("block")
            .groupBy("block")
        )
        requests = texts.applyInArrow(
            lambda block: _build_lookup_requests(model, block), _QUESTIONS
        )
        requests = requests.repartition("length", "shard", salt).sortWithinPartitions(
            "length", "shard"
        )
        cogrouped = texts.cogroup(
            map_batches(requests, model.answers, _ANSWERS).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, responses: _score_block(model, block, responses), schema
        )

    with releasing_shuffles(docs.sparkSession):
        return union_incrementally(map(score_wave, range(waves))).toDF(
            *keep, *_SCORES.names
        )


def _estimate_token_count(texts: DataFrame) -> int:
    return int(texts.agg(F.sum(F.length("text") / _TOKEN_BYTES + 1)).first()[0] or 0)


def _build_shard_schema(*names: str) -> str:
    return ", ".join(["shard long", *(f"{name} array<long>" for name in names)])


def _flatten_to_numpy(arrays: pa.ListArray) -> np.ndarray:
    return arrays.flatten().to_numpy()


def _iter_key_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[list[int], Batches]]:
    """Group consecutive rows by ``keys``. Each group consists of one or more batch slices."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = sorted(
            {int(offset) for key in keys for offset in runs(batch[key].to_numpy())[0]}
        )
        return (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )

    parts = (part for batch in batches for part in split_by_key(batch))
    return groupby(parts, lambda part: [part[key][0].as_py() for key in keys])


def _coalesce_into_blocks(
    parts: Batches, last_col: str = "first"
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until ``first`` or ``last_col`` holds about ``BLOCK_TOKENS`` words."""

    def count_tokens(part: pa.RecordBatch) -> int:
        return max(len(part[name].flatten()) for name in ("first", last_col))

    blocks = chunk_by_size(parts, count_tokens, BLOCK_TOKENS)
    return (
        pa.concat_batches(block) if len(block) > 1 else block[0] for block in blocks
    )


def _map_shards(
    spark: SparkSession, shards: int, rows_of: Callable[[int], Batches], *arrays: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                yield from rows_of(number)

    return map_batches(
        spark.range(0, shards, numPartitions=shards),
        process_partition,
        _build_shard_schema(*arrays),
    )


def _build_shards_in_waves(
    count_ngrams: Callable[[slice], DataFrame],
    kind: type,
    home: Shards,
    waves: int,
    tries: Shards | None = None,
) -> tuple[int, int, np.ndarray]:
    """Aggregate counts by shard, one wave at a time, and write all shards, including empty ones.

    Bigram shards are built on the trigram ``tries``. Return the sum of the first count column, the
    number of distinct n-grams, and their discounts.
    """
    schema = "total long, ngrams long, n1 long, n2 long, n3 long, n4 long"
    totals = 0
    for wave in range(min(waves, home.shards)):
        counts_df = count_ngrams(slice(wave, None, waves))
        empty_arrays = [F.array().cast("array<long>")] * (len(counts_df.columns) - 1)
        placeholder_df = counts_df.sparkSession.range(
            wave, home.shards, waves, 1
        ).select("id", *empty_arrays)
        sharded_df = (
            counts_df.union(placeholder_df)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        stats_df = map_batches(
            sharded_df, partial(_build_shards, kind, home, tries), schema
        )
        totals += np.array(stats_df.groupBy().sum().collect()[0])
    return int(totals[0]), int(totals[1]), estimate_discounts(totals[2:])


def _build_shards(
    kind: type, home: Shards, tries: Shards | None, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for (number,), parts in _iter_key_groups(batches, "shard"):
        ngrams, counts = _sum_ngram_counts(parts)
        trie_args = [tries.open(TrigramCounts, number).trie] if tries else []
        home.write(kind.build(*trie_args, ngrams, *counts), number)
        count_of_counts = {
            f"n{freq}": [np.count_nonzero(counts[0] == freq)] for freq in range(1, 5)
        }
        yield pa.record_batch(
            {"total": [counts[0].sum()], "ngrams": [len(counts[0])], **count_of_counts}
        )


def _sum_ngram_counts(parts: Batches) -> tuple[NGrams, list[np.ndarray]]:
    """Return the distinct n-grams and their summed counts, aggregating one block at a time."""
    ngrams, counts = None, []
    for batch in _coalesce_into_blocks(parts):
        length = sum(name in POSITION_COLUMNS for name in batch.schema.names)
        columns = [_flatten_to_numpy(column) for column in batch.columns[1:]]
        if ngrams is not None:
            columns = list(
                map(np.append, [*ngrams.words[ngrams.ids], *counts], columns)
            )
        ngrams, positions = NGrams.of_hashes(columns[:length]).distinct()
        counts = [sums(positions, column) for column in columns[length:]]
    return ngrams, counts


def _trigram_rows(
    shards: int, batches: Batches, wave: slice = slice(None)
) -> Iterator[pa.RecordBatch]:
    texts = (text.as_py() for batch in batches for text in batch["text"])
    for block in chunk_by_size(
        texts, lambda text: len(text) // _TOKEN_BYTES + 1, BLOCK_TOKENS
    ):
        trigrams, positions = NGrams.of_texts(block)[0].within(shards, wave).distinct()
        yield trigrams.rows(shards, n=np.bincount(positions))


def _bigram_rows(drafts: Shards, wave: slice, number: int) -> Iterator[pa.RecordBatch]:
    """Yield bigram continuation counts, which are additive because trigram shards are disjoint."""
    bigrams = drafts.open(TrigramCounts, number).trie.bigrams()
    bigrams, positions = bigrams.within(drafts.shards, wave).distinct()
    yield bigrams.rows(drafts.shards, n=np.bincount(positions))


def _word_rows(
    drafts: Shards, final: Shards, wave: slice, number: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for a trigram shard's last words and a bigram shard's first words."""

    def build_batch(
        words: np.ndarray, counts: np.ndarray, first_ids: np.ndarray, n: np.ndarray
    ) -> pa.RecordBatch:
        bigram_stats = {"total": n, "once": n == 1, "twice": n == 2, "more": n > 2}
        totals = {"counts": counts}
        totals |= {
            name: sums(first_ids, values, len(words))
            for name, values in bigram_stats.items()
        }
        unigrams = NGrams(words, np.flatnonzero(counts + totals["total"])[None])
        unigrams = unigrams.within(final.shards, wave)
        return unigrams.rows(
            final.shards,
            **{name: values[unigrams.ids[0]] for name, values in totals.items()},
        )

    (trie, counts), bigrams = drafts.open(TrigramCounts, number), final.open(
        BigramShard, number
    )
    counts = sums(trie.successors.nodes()[1], counts, len(trie.words))
    yield build_batch(trie.words, counts, trie.contexts.parents(), bigrams.by_context)
    counts = np.zeros_like(bigrams.words)
    yield build_batch(
        bigrams.words, counts, bigrams.successors.parents(), bigrams.others
    )


def _discount(
    drafts: Shards, final: Shards, discounts: np.ndarray, number: int
) -> Batches:
    final.write(TrigramShard.of(drafts.open(TrigramCounts, number), discounts), number)
    return [pa.record_batch({"shard": [number]})]


def _build_lookups(
    model: LanguageModel, block: pa.Table
) -> tuple[Questions, np.ndarray]:
    """Return a block's lookups and text lengths. The requests are independent of row order."""
    trigrams, lengths = NGrams.of_texts(block["text"].to_pylist())
    return Questions(model, trigrams), lengths


def _build_lookup_requests(model: LanguageModel, block: pa.Table) -> pa.Table:
    lookups, _ = _build_lookups(model, block)
    return pa.Table.from_batches(lookups.rows(block["block"][0].as_py()))


def _score_block(
    model: LanguageModel, block: pa.Table, responses: pa.Table
) -> pa.Table:
    lookups, lengths = _build_lookups(model, block)
    starts = np.cumsum(lengths) - lengths
    passthrough = block.drop_columns(["text", "block"])
    totals = [
        np.add.reduceat(per_token, starts) for per_token in lookups.results(responses)
    ]
    return pa.table(
        [*passthrough.columns, lengths, *totals],
        names=[*passthrough.column_names, *_SCORES.names],
    )
