"""Test the predefined corpus jobs and the pipeline on standard and edge-case tables."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cutline.llm import plans, plans_sql
from cutline.llm.tables import read_corpus_table
from cutline.sources.workspace import cut_lineage
from tests.llm.corpus import make_edge_case_docs, with_conflicting_columns, write_corpus
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import simhash
from tests.support import assert_same_rows, assert_same_table


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def expected_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def count_words_by_source(docs):
    return Counter(doc.source for doc in docs for _ in doc.text.encode().split())


def standard_targets(sizes):
    return reference_targets(
        sizes, dict(zip(sorted(sizes), plans.SOURCE_WEIGHTS * len(sizes)))
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)
    )


def test_near_duplicates(spark, small_tables):
    texts = read_column_by_id(small_tables, "documents", "text")
    rows = plans.group_near_duplicates(spark, small_tables).collect()
    expected = [(doc_id, f"{simhash(text):016x}") for doc_id, text in texts.items()]
    assert_same_rows([row[:2] for row in rows], expected)
    assert (
        len({row.component_id for row in rows}) <= len(set(texts.values())) < len(rows)
    )


def test_language_model_scores(spark, small_tables):
    texts = read_column_by_id(small_tables, "documents", "text")
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if expected_fold(doc_id) != 1]
    )
    rows = plans.score_with_language_model(spark, small_tables).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert_same_rows(actual, [reference.exact_columns(*row) for row in texts.items()])
    assert all(row.held_out == (expected_fold(row.doc_id) == 1) for row in rows)
    assert {row.train_tokens for row in rows} == {reference.tokens}


def test_url_verdicts(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_tables}/pages.parquet").create_view("pages")
        expected = pa.table(conn.sql(plans_sql.JUDGE_PAGE_URLS))
    assert_same_table(plans.judge_page_urls(spark, medium_tables).toArrow(), expected)


def test_token_digests(spark, small_tables, library):
    expected = []
    for doc_id, text in read_column_by_id(small_tables, "documents", "text").items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(plans.encode_and_decode(spark, small_tables).collect(), expected)


def test_similar_embeddings(spark, large_tables):
    vectors, labels = (
        read_column_by_id(large_tables, "embeddings", name)
        for name in ("embedding", "label")
    )
    rows = plans.group_similar_embeddings(spark, large_tables).collect()
    matrix = np.array([vectors[row.vec_id] for row in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    row_labels = np.array([labels[row.vec_id] for row in rows])
    exact_counts = (
        (matrix @ matrix.T >= 0.98) & (row_labels == row_labels[:, None])
    ).sum(axis=1) - 1
    actual_counts = np.array([row.n_links for row in rows])
    assert len(rows) == len(vectors) and (actual_counts <= exact_counts).all()
    assert actual_counts.sum() >= 0.95 * exact_counts.sum()


def test_source_mix(spark, small_tables):
    sizes = count_words_by_source(
        read_corpus_table(spark, small_tables, "documents").collect()
    )
    sampled_counts = (
        plans.plan_source_mix(spark, small_tables).groupBy("source").sum("taken")
    )
    assert dict(sampled_counts.collect()) == pytest.approx(
        standard_targets(sizes), abs=0.501
    )


def test_quality_on_held_out_labels(spark, large_tables):
    labels = read_column_by_id(large_tables, "labels", "quality")
    rows = plans.score_document_quality(spark, large_tables).collect()
    assert all(row.held_out == (expected_fold(row.doc_id) == 0) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in eval_rows if labels[row.doc_id]]) > 0.99
    assert (
        np.mean([row.predicted for row in eval_rows if not labels[row.doc_id]]) < 0.15
    )


def test_each_pipeline_stage_transforms_its_input(spark, medium_tables, library):
    stage_dfs = [read_corpus_table(spark, medium_tables, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(cut_lineage(stage(spark, stage_dfs[-1], medium_tables)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, filtered, deduped, mixed = (df.collect() for df in stage_dfs)
    scores = (
        plans.score_document_quality(spark, medium_tables)
        .where("predicted = 1")
        .collect()
    )
    assert {doc.doc_id for doc in filtered} == {row.doc_id for row in scores}
    assert set(deduped) < set(filtered) < set(raw) and len(
        {doc.text for doc in deduped}
    ) == len(deduped)
    targets = standard_targets(count_words_by_source(deduped))
    assert count_words_by_source(mixed) == pytest.approx(targets, abs=0.501)
    assert all(doc.n_chars == len(doc.text) for doc in mixed)

    encodings = library.encode_batch(
        [doc.text for doc in mixed], add_special_tokens=False
    )
    actual = corpus_pipeline.run(spark, medium_tables).select("doc_id", "ids").collect()
    assert sorted(actual) == sorted(
        (doc.doc_id, encoding.ids) for doc, encoding in zip(mixed, encodings)
    )


def test_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    rows = [(doc_id, text, None, None, None) for doc_id, text in make_edge_case_docs()]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows, labels=[(None, 0, 0), (3, None, None)]
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), "score", "size", "id", "ids"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    assert_same_rows(
        docs.select("doc_id").collect(), [(None,), (3,), (4,), (6,), (7,), (8,)]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[])
    corpus_pipeline.main([data_dir, str(tmp_path / "tokens")])
    assert (
        spark.read.parquet(str(tmp_path / "tokens")).select("doc_id", "ids").collect()
        == []
    )


def test_readme_example_runs(spark, small_tables):
    readme = Path(plans.__file__).with_name("README.md").read_text("utf-8")
    docs, labels = (
        read_corpus_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)
    namespace = {"spark": spark, "docs": docs, "labels": labels, "tokenizer_path": path}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert namespace["tokens"].select("ids").first().ids
