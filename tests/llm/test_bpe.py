"""Tests for BPE encoding and decoding, with the tokenizers library as the reference."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cutline.llm import bpe
from cutline.llm.merges import MergeTable
from tests.llm.corpus import documents, make_edge_case_docs, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_physical_plan

# Fragments whose normalisation, pre-tokenization or merging depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "'",
    "s",
    "'ll",
    "a",
]
EDGE_CASE_FRAGMENTS += [
    "aaa",
    "!",
    "7",
    "é",
    "\u0301",
    "Σ",
    "İ",
    "😀",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=3)), max_size=25
).map("".join)


def read_tokenizer_definition(file_name):
    return Path(os.environ["TOKENIZER_DIR"], file_name).read_text("utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    definition = read_tokenizer_definition(request.param)
    return bpe.Vocabulary(definition), Tokenizer.from_str(definition)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_matches_reference_tokenizer(both, texts):
    vocabulary, tokenizer = both
    actual = vocabulary.encode(pa.array(["cut off", *texts])[1:]).to_pylist()
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_encodes_and_decodes_edge_cases_across_blocks(spark, both, monkeypatch):
    vocabulary, tokenizer = both
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 100)
    monkeypatch.setattr(bpe, "_PART_BYTES", 8)
    rows = [*make_edge_case_docs(), (-1, "a" * 50_001 + "<|endoftext|>")]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded").coalesce(
        2
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    ids = [reference_token_ids(tokenizer, text) for _, text in rows]
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
    expected = zip([doc_id for doc_id, _ in rows], ids, decoded)
    assert_same_rows(result.select("doc_id", "ids", "decoded").collect(), expected)
    assert not vocabulary.decodes_to_bytes or decoded == [
        text or "" for _, text in rows
    ]
    assert (
        "Exchange (" not in get_physical_plan(result)
        and get_physical_plan(result).count("per_task(") == 1
    )


def test_decode_matches_reference_on_invalid_ids(spark, both):
    vocabulary, tokenizer = both
    rows = [
        ([5, 999_999, 6],),
        ([172, 253, 40, 127],),
        ([],),
        (None,),
        ([-1, None, 5],),
    ]
    actual = bpe.decode(make_df(spark, rows, "ids array<int>"), vocabulary).collect()
    cleaned_ids = [[5, 999_999, 6], [172, 253, 40, 127], [], [], [5]]
    assert [row.decoded for row in actual] == tokenizer.decode_batch(
        cleaned_ids, skip_special_tokens=False
    )


def test_empty_input(spark, both):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), both[0]), both[0]).collect() == []
    )


def test_rejects_unsupported_tokenizers():
    definition = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    for section, overrides in ("model", {"dropout": 0.1}), (
        "pre_tokenizer",
        {"use_regex": False},
    ):
        with pytest.raises(ValueError, match="tokenizer"):
            bpe.Vocabulary(
                json.dumps(definition | {section: definition[section] | overrides})
            )
    definition["added_tokens"][0]["content"] = "the end"
    with pytest.raises(ValueError, match="spans a gap"):
        bpe.Vocabulary(json.dumps(definition))
    with pytest.raises(ValueError, match="rank after"):
        MergeTable([(2, 0, 3), (0, 1, 2)])
