"""Test source mixing against a reference implementation of token budget redistribution."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cutline.llm.mixing import (
    mix_sources,
    plan_mix,
    round_robin_weights,
    with_source_targets,
)
from tests.llm.corpus import make_edge_case_docs, random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, session_setting

TOKEN_COUNT_SCHEMA = "doc_id long, source string, tokens long"
TEXT_SCHEMA = "doc_id long, text string, source string"

# Sorted by code point, which differs from UTF-16 sort order.
SOURCES = ["", "B", "a", "\uffee", "😀", None]
WEIGHTS = dict(zip(SOURCES, [5, 2, 1] * 2))


def reference_targets(sizes, weights, budget_ratio=1.0):
    targets, pending = {}, set(sizes)
    while pending:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(targets.values())
        quotas = {
            source: remaining_budget * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            source: 3 * sizes[source]
            for source in pending
            if quotas[source] > 3 * sizes[source]
        }
        targets |= capped or quotas
        pending -= targets.keys()
    return targets


def make_token_count_rows():
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [1, 4, 50, 11, 20, 8], k=600)
    rows = [
        (doc_id, source, rng.randrange(300)) for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "a", 5),
        (None, "a", 9),
        (700, "B", None),
        (701, None, -4),
        (702, "a", 10**4),
    ]
    return rows + rows[:30] + edge_cases


@pytest.mark.parametrize("share", [0.01, 1.0, 4.0])
def test_each_source_is_sampled_to_exact_token_budget(spark, share):
    rows, sizes = make_token_count_rows(), Counter()
    for _, source, tokens in rows:
        sizes[source] += max(tokens or 0, 0)
    docs = with_conflicting_columns(
        make_df(spark, rows, TOKEN_COUNT_SCHEMA),
        "Size",
        "key",
        "range",
        "row",
        "start",
        "taken",
    )
    plan = plan_mix(
        docs, F.col("tokens"), round_robin_weights([5, 2, 1]), share
    ).collect()
    assert_same_rows([row[:3] for row in plan], rows)
    for source, target in reference_targets(sizes, WEIGHTS, share).items():
        source_rows = [row for row in plan if row.source == source]
        source_rows.sort(key=lambda row: (row.offset, row.size))
        assert {(row.source_size, row.key) for row in source_rows} == {
            (sizes[source], "extra")
        }
        assert source_rows[0].target == pytest.approx(target)
        assert [row.offset for row in source_rows] == [
            0,
            *accumulate(row.size for row in source_rows[:-1]),
        ]
        epochs, remainder = divmod(int(source_rows[0].target + 0.5), sizes[source])
        for row in source_rows:
            assert row.taken == epochs * row.size + min(
                max(remainder - row.offset, 0), row.size
            )
            assert row.taken <= 3 * row.size


def test_sampling_order_depends_only_on_seed(spark):
    def collect_plan(n_partitions, seed):
        docs = make_df(spark, make_token_count_rows(), TOKEN_COUNT_SCHEMA).repartition(
            n_partitions
        )
        with session_setting(spark, "spark.sql.shuffle.partitions", n_partitions):
            return Counter(
                plan_mix(docs, F.col("tokens"), F.lit(1), seed=seed).collect()
            )

    assert (
        collect_plan(1, seed=0) == collect_plan(13, seed=0) != collect_plan(1, seed=1)
    )


def test_source_without_weight_or_tokens_has_zero_target(spark):
    sizes = [("a", 10), ("b", 10), ("c", 0), ("d", 10)]
    weight = F.when(F.col("source") == "b", 0).when(F.col("source") != "d", 1)
    targets = with_source_targets(
        make_df(spark, sizes, "source string, source_size long"), weight, 0.5
    )
    assert [row.target for row in sorted(targets.collect())] == [15, 0, 0, 0]


def test_mixed_documents_match_target_word_counts(spark):
    def count_words_by_source(rows):
        return Counter(row[2] for row in rows for _ in (row[1] or "").encode().split())

    rng = random.Random(2)
    rows = [(doc_id, text, "a") for doc_id, text in make_edge_case_docs()]
    rows += [
        (100 + n, f" {random_text(rng, 900)}\n", SOURCES[n % 6]) for n in range(60)
    ]
    docs = with_conflicting_columns(make_df(spark, rows, TEXT_SCHEMA), "size", "rest")
    mixed = mix_sources(docs, round_robin_weights([5, 2, 1]))
    actual = mixed.collect()
    originals = {doc_id: text for doc_id, text, _ in rows}
    targets = reference_targets(count_words_by_source(rows), WEIGHTS)
    assert count_words_by_source(actual) == pytest.approx(targets, abs=0.501)
    assert mixed.columns == docs.columns and {row.size for row in actual} == {"extra"}
    assert all(originals[row.doc_id].startswith(row.text) for row in actual)
    assert sum(row.text != originals[row.doc_id] for row in actual) <= len(SOURCES)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    docs = make_df(spark, rows, TEXT_SCHEMA)
    assert mix_sources(docs, F.lit(1)).collect() == []
