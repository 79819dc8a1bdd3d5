"""Convert raw documents to token ids: filter by quality, drop near duplicates, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus
tables. Every stage except the last preserves the columns of ``documents``.

Each stage inherits its handling of nulls, duplicate rows and extra columns from the underlying
operator. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.llm import bpe, mixing, plans, quality, simhash
from cutline.llm.tables import read_corpus_table
from cutline.sources.workspace import cut_lineage, releasing_shuffles, scratch_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop rejected or empty documents."""
    return quality.filter_by_quality_score(
        docs, plans.train_standard_classifier(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep one document per group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word count.

    One document copy per source may be truncated, so ``n_chars`` is recomputed.
    """
    mixed_df = mixing.mix_sources(
        docs, mixing.round_robin_weights(plans.SOURCE_WEIGHTS)
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``lang``, ``source``, ``ids`` and ``n_tokens``.

    ``decoded_sha256`` is a hash of the decoded text, so consumers can verify their tokenizer.
    Null text produces no token ids.
    """
    vocabulary = plans.load_standard_vocabulary(spark)
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        *("doc_id", "lang", "source", "ids"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_and_decode", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    with releasing_shuffles(spark), scratch_tables(spark) as materialize:
        for stage in initial_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = cut_lineage(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    run(SparkSession.builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
