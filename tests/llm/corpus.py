"""Small synthetic corpora and helpers for the LLM tests."""

import random

from pyspark.sql import functions as F

from cutline.llm.tables import SCHEMAS
from tests.support import make_df, get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "two words",
    "İstanbul ΣΑΣ straße e\u0301 站点 😀😀 no\u00a0break\x1cunit\x00zero",
    "again " * 50,
]


def random_text(rng: random.Random, n_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def make_edge_case_docs() -> list[tuple]:
    """Return ``(doc_id, text)`` rows: edge cases, a very long text, a duplicate and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(0), 60_000)]))
    return [*rows, rows[6], (None, "a text without an id")]


def documents(spark, rows):
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *col_names):
    """Add the named columns, a column with special characters in its name, and a map column."""
    extra_cols = {name: F.lit("extra") for name in (*col_names, "a.b c")}
    return df.withColumns(extra_cols | {"tags": F.create_map(F.lit("key"), F.lit(1))})


def write_corpus(spark, output_dir, **tables) -> str:
    """Write the given corpus tables as Parquet under ``output_dir`` and return its path."""
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).repartition(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def assert_no_python_udfs(df):
    """Assert that the physical plan has no Python, Arrow or pandas operators."""
    assert not any(
        name in get_physical_plan(df) for name in ("Python", "Arrow", "Pandas")
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
