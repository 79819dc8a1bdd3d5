"""Test the sharded trigram model against a reference model, and Elias-Fano sequences against arrays."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutline.llm import language_model
from cutline.llm.elias_fano import EliasFano
from cutline.llm.language_model import (
    LanguageModel,
    Questions,
    score_texts,
    train_language_model,
)
from cutline.llm.ngrams import NGrams, dense_rank_pairs
from cutline.llm.ngrams import hash_tokens as hashes_of
from cutline.llm.trie import BigramShard, TrigramShard
from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


@settings(max_examples=200, deadline=None, database=None)
@given(st.data(), st.sampled_from([0, 5, 1000, 2**50]))
def test_elias_fano_access_and_search_match_array(data, max_value):
    values = sorted(
        data.draw(st.lists(st.integers(0, max_value), min_size=1, max_size=300))
    )
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(values))] * 2)))
    sequence = EliasFano.of(np.array(values))
    assert sequence.at(np.arange(len(values))).tolist() == values
    queries = np.array([0, 2**52, *values, *(value + 1 for value in values)])
    actual = sequence.find(
        queries, np.full(len(queries), start), np.full(len(queries), stop)
    )
    in_range = values[start:stop]
    assert actual.tolist() == [
        start + in_range.index(v) if v in in_range else -1 for v in queries
    ]


def test_elias_fano_encoding_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 64, 100_000))
    assert 8 * sum(part.nbytes for part in EliasFano.of(values)) < 11 * len(values)


def reference_tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_trigrams(text):
    tokens = [b"", b"", *reference_tokens(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Dictionary-based trigram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.counts = Counter(
            token for text in texts for token in reference_tokens(text)
        )
        self.tokens = self.counts.total()
        trigrams = Counter(
            trigram for text in texts for trigram in reference_trigrams(text)
        )
        self.orders = list(
            map(self._order, (Counter(ngram[1:] for ngram in trigrams), trigrams))
        )

    @staticmethod
    def _order(ngrams):
        n = Counter(ngrams.values())
        discount = {
            k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
        }
        discounted_counts = {
            ngram: count - discount[min(count, 3)] for ngram, count in ngrams.items()
        }
        contexts = defaultdict(lambda: np.zeros(2))
        for ngram, count in ngrams.items():
            contexts[ngram[:-1]] += count, count - discounted_counts[ngram]
        return discounted_counts, dict(contexts)

    def base(self, token):
        return (self.counts[token] + 0.5) / (self.tokens + 0.5 * (len(self.counts) + 1))

    def probability(self, trigram):
        probability = self.base(trigram[-1])
        for (discounted_counts, contexts), ngram in zip(
            self.orders, (trigram[1:], trigram)
        ):
            total, backoff_mass = contexts.get(ngram[:-1], (1, 1))
            probability = (
                discounted_counts.get(ngram, 0) + backoff_mass * probability
            ) / total
        return probability

    def exact_columns(self, doc_id, text):
        tokens = reference_tokens(text)
        base_score = math.fsum(math.log10(self.base(token)) for token in tokens)
        return (
            doc_id,
            len(tokens),
            sum(token in self.counts for token in tokens),
            base_score,
        )


def make_phrase_texts(seed, count):
    """Generate texts from a fixed pool of phrases, so that words are predictable from context."""
    phrases = [random_text(random.Random(i), 4) for i in range(300)]
    rng = random.Random(seed)
    return [" ".join(rng.choices(phrases, k=rng.randint(1, 30))) for _ in range(count)]


TRAINING_ROWS = make_edge_case_docs() + list(enumerate(make_phrase_texts(1, 300), 100))
HOLDOUT_ROWS = list(enumerate([*make_phrase_texts(2, 40), "never seen before"], 1000))
REFERENCE_MODEL = ReferenceModel([text for _, text in TRAINING_ROWS])


def score_and_check(spark, model):
    """Score all rows, check the columns that are independent of model layout, and return the rows."""
    docs = with_conflicting_columns(
        documents(spark, TRAINING_ROWS + HOLDOUT_ROWS),
        "score",
        "kept",
        "shard",
        "block",
    )
    rows = score_texts(docs.repartition(3), model).collect()
    expected = [
        REFERENCE_MODEL.exact_columns(*row) for row in TRAINING_ROWS + HOLDOUT_ROWS
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    held_out = [row for row in rows if (row.doc_id or 0) >= 1000]
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )
    return rows


def test_scores_match_reference_within_quantisation_error(spark, tmp_path):
    model = train_language_model(
        documents(spark, TRAINING_ROWS), str(tmp_path / "with space")
    )
    texts = dict(TRAINING_ROWS + HOLDOUT_ROWS)
    for row in score_and_check(spark, LanguageModel.load(spark, model.folder)):
        expected = sum(
            math.log10(REFERENCE_MODEL.probability(trigram))
            for trigram in reference_trigrams(texts[row.doc_id])
        )
        assert row.score == pytest.approx(expected, abs=0.012 * row.n_tokens)


@pytest.fixture(scope="module")
def sharded(spark):
    """Train a model whose most frequent words exceed the token limit of a single shard."""
    return train_language_model(
        documents(spark, TRAINING_ROWS).repartition(3), shard_tokens=2000
    )


def test_small_shards_and_blocks_preserve_counts(spark, monkeypatch, sharded):
    assert (sharded.tokens, sharded.distinct) == (
        REFERENCE_MODEL.tokens,
        len(REFERENCE_MODEL.counts),
    )
    assert max(REFERENCE_MODEL.counts.values()) > 3 * 2000
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 3000)
    score_and_check(spark, sharded)


def test_counts_are_summed_across_blocks_within_task(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 3000)
    batch = pa.record_batch(
        {"text": [(text or "").encode() for _, text in TRAINING_ROWS]}
    )
    partial_counts = list(language_model._trigram_rows(1, [batch]))
    _, (counts,) = language_model._sum_ngram_counts(partial_counts)
    expected = Counter(
        trigram for _, text in TRAINING_ROWS for trigram in reference_trigrams(text)
    )
    assert len(partial_counts) > 3 and sorted(counts) == sorted(expected.values())


def test_ngrams_do_not_collide_with_over_a_million_rare_words(spark):
    texts = [" ".join(f"w{doc_id}x{i}" for i in range(1000)) for doc_id in range(1100)]
    model = train_language_model(documents(spark, list(enumerate(texts))))
    phrases = documents(spark, [(0, "w7x1 w7x2 w7x3"), (1, "w7x1 w8x2 w7x3")])
    seen, unseen = sorted(score_texts(phrases, model).collect())
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 5


def test_trigrams_stay_distinct_when_packed_ids_would_overflow():
    ids = np.array([[2**20, 0, 2**21, 0], [5, 5, 5, 5], [7, 7, 7, 7]])
    distinct, positions = NGrams(np.arange(2**22), ids).distinct()
    assert distinct.ids[0].tolist() == [0, 2**20, 2**21] and positions.tolist() == [
        1,
        0,
        2,
        0,
    ]


def test_scores_are_independent_of_block_and_wave_size(spark, monkeypatch, sharded):
    expected = {row.doc_id: row.score for row in score_and_check(spark, sharded)}
    monkeypatch.setattr(language_model, "WAVE_TOKENS", 30_000)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 500)
    multi_wave_model = train_language_model(
        documents(spark, TRAINING_ROWS), shard_tokens=2000
    )
    assert {
        row.doc_id: row.score for row in score_and_check(spark, multi_wave_model)
    } == pytest.approx(expected)


def test_conditional_probabilities_sum_to_one(sharded):
    word_hashes = hashes_of(b" ".join([*REFERENCE_MODEL.counts, b"unseen"]))
    for context in [b"w1 w1", b"w500 w1", b"w2 unseen", b"w1 w40", b"w300 w400"]:
        context_hashes = [
            np.full_like(word_hashes, word_hash) for word_hash in hashes_of(context)[:2]
        ]
        lookups = Questions(sharded, NGrams.of_hashes([*context_hashes, word_hashes]))
        *_, scores = lookups.results(
            pa.Table.from_batches(sharded.answers(lookups.rows(0)))
        )
        assert (10**scores).sum() == pytest.approx(1, abs=0.02)


def test_shard_is_memory_mapped(sharded):
    allocated_before = pa.total_allocated_bytes()
    shard = sharded.open(TrigramShard, 0)
    assert (
        pa.total_allocated_bytes() == allocated_before
        and not shard.probabilities.codes.flags.owndata
    )
    assert (
        len(list(Path(sharded.folder.removeprefix("file:")).iterdir()))
        == 3 * sharded.shards
    )


def test_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, [(1, "two words")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert score_texts(documents(spark, []), model).collect() == []


def test_sharded_scores_match_reference_within_quantisation_error(spark, sharded):
    texts = dict(TRAINING_ROWS + HOLDOUT_ROWS)
    for row in score_and_check(spark, sharded):
        expected = sum(
            math.log10(REFERENCE_MODEL.probability(trigram))
            for trigram in reference_trigrams(texts[row.doc_id])
        )
        assert row.score == pytest.approx(expected, abs=0.012 * row.n_tokens)


def test_plan_groups_typed_ngrams_by_shard_and_lookup_results_by_block(spark, sharded):
    plan = get_physical_plan(score_texts(documents(spark, HOLDOUT_ROWS), sharded))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert any("shard" in line for line in shuffles)
    assert "FlatMapCoGroupsInArrow" in plan and "third" in plan


def encode_texts(rows):
    return [(text or "").encode() for _, text in rows]


def test_wave_counts_only_trigrams_in_its_shards():
    batch = pa.record_batch({"text": encode_texts(TRAINING_ROWS)})
    (all_counts,) = language_model._trigram_rows(5, [batch])
    for wave in slice(0, None, 2), slice(1, None, 2):
        (wave_counts,) = language_model._trigram_rows(5, [batch], wave)
        assert wave_counts.to_pylist() == all_counts.to_pylist()[wave]


def test_bigram_shards_are_much_smaller_than_trigram_shards(sharded):
    model_dir = Path(sharded.folder.removeprefix("file:"))
    bigram_bytes, trigram_bytes = (
        sum(file.stat().st_size for file in model_dir.glob(f"{shard_cls.__name__}-*"))
        for shard_cls in (BigramShard, TrigramShard)
    )
    assert bigram_bytes < 0.4 * trigram_bytes


def test_bigram_counts_are_exact(sharded):
    shards = [sharded.open(BigramShard, shard_id) for shard_id in range(sharded.shards)]
    counts = np.concatenate(
        [part for shard in shards for part in (shard.by_context, shard.others)]
    )
    trigrams = {
        trigram for _, text in TRAINING_ROWS for trigram in reference_trigrams(text)
    }
    assert sorted(counts) == sorted(
        Counter(trigram[1:] for trigram in trigrams).values()
    )


def test_lookup_requests_are_deduplicated_per_block(sharded):
    block = pa.table(
        {"text": encode_texts(HOLDOUT_ROWS), "block": [0] * len(HOLDOUT_ROWS)}
    )
    requests = language_model._build_lookup_requests(sharded, block)
    trigrams = {
        trigram for _, text in HOLDOUT_ROWS for trigram in reference_trigrams(text)
    }
    bigrams = {bigram for trigram in trigrams for bigram in (trigram[:2], trigram[1:])}
    assert len(requests["second"].combine_chunks().flatten()) == len(bigrams)
    assert len(requests["third"].combine_chunks().flatten()) == len(trigrams)


# Synthetic input covering all ASCII whitespace, whitespace look-alikes and invalid UTF-8 bytes.
BYTE_TEXT_STRATEGY = st.lists(
    st.sampled_from(b" \t\n\x0b\x0c\r\x00\x1c\x85\xa0\xffaAZ")
).map(bytes)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(BYTE_TEXT_STRATEGY, min_size=1))
def test_block_tokens_match_per_text_tokens(texts):
    (vocabulary, ids), lengths = NGrams.of_texts(texts)
    actual = np.split(vocabulary[ids[2]], np.cumsum(lengths)[:-1])
    assert [tokens.tolist() for tokens in actual] == [
        hashes_of(text).tolist() for text in texts
    ]


@pytest.mark.parametrize("largest", [3, 2**31 - 1])
def test_dense_rank_pairs_handles_small_and_large_ids(largest):
    pairs = np.random.default_rng(0).choice([0, 1, largest], (2, 100))
    *distinct_pairs, ranks = dense_rank_pairs(*pairs)
    expected, positions = np.unique(pairs, axis=1, return_inverse=True)
    assert np.array_equal(distinct_pairs, expected) and np.array_equal(
        ranks, positions.ravel()
    )


def test_elias_fano_handles_sparse_and_dense_lookups():
    values = np.cumsum(np.random.default_rng(0).integers(1, 64, 10_000))
    sequence = EliasFano.of(values)
    for positions in np.arange(0, len(values), 97), np.arange(len(values)):
        bounds = np.zeros_like(positions), np.full_like(positions, len(values))
        assert np.array_equal(sequence.at(positions), values[positions])
        assert np.array_equal(sequence.find(values[positions], *bounds), positions)


def test_empty_waves_and_shards_do_not_affect_scores(spark, monkeypatch):
    train_df = documents(spark, [(doc_id, "") for doc_id in range(8)])
    test_df = documents(spark, [(0, ""), (1, "two words")])
    expected = sorted(score_texts(test_df, train_language_model(train_df)).collect())
    monkeypatch.setattr(language_model, "WAVE_TOKENS", 4)
    assert (
        sorted(
            score_texts(
                test_df, train_language_model(train_df, shard_tokens=2)
            ).collect()
        )
        == expected
    )
