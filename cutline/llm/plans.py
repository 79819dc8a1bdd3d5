"""Predefined corpus jobs over the standard tables. Each job takes ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.llm import bpe, mixing, quality
from cutline.llm.columns import in_fold, null_to_empty, word_count
from cutline.llm.embeddings import cluster_embeddings
from cutline.llm.language_model import score_texts, train_language_model
from cutline.llm.simhash import simhash_groups
from cutline.llm.tables import read_corpus_table
from cutline.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from cutline.sources.workspace import cut_lineage

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = 5, 2, 1
TOKENIZER_FILE = "word_bpe_49k.json"

# The fold (20% of the documents) held out from each model's training data for evaluation.
QUALITY_HELD_OUT_FOLD = 0
LANGUAGE_HELD_OUT_FOLD = 1


def train_standard_classifier(
    docs: DataFrame, data_dir: str
) -> quality.CompressionClassifier:
    """Train the quality classifier on the labeled documents, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), QUALITY_HELD_OUT_FOLD)
    return quality.train_quality_classifier(docs, labels.where(~held_out))


def load_standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the standard tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.Vocabulary.load(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 80% of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), LANGUAGE_HELD_OUT_FOLD)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the standard URL rules. Unmatched pages are allowed."""
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    vocabulary = load_standard_vocabulary(spark)
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at a cosine threshold of 0.98, keeping one per cluster."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id", "source", word_count(null_to_empty("text")).alias("size")
    )
    weights = mixing.round_robin_weights(SOURCE_WEIGHTS)
    plan = mixing.plan_mix(cut_lineage(doc_sizes), F.col("size"), weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a compression classifier trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs, train_standard_classifier(docs, data_dir)
    ).select(
        "doc_id",
        in_fold(F.col("doc_id"), QUALITY_HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )
