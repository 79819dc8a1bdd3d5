"""Detect the license of every file in a directory tree using only DataFrame operations.

Candidate passages are matched against license templates by the cosine similarity of their sparse
TF-IDF vectors. A file with no match inherits from the license file in its nearest ancestor folder.

File contents are read once and never shuffled. Passages are deduplicated before scoring, and
ancestors are looked up once per folder rather than per file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutline.llm.columns import array_literal, let, null_to_empty
from cutline.llm.license_texts import TEMPLATES
from cutline.operators.skew import skew_join
from cutline.sources.workspace import cut_lineage, scratch_tables

MIN_COSINE = 0.7

# Limit on the combined length of all templates, since their terms are sent to every task.
MAX_TEMPLATE_CHARS = 2**23

# Squared term weights are rounded up to powers of this base to keep the number of buckets small.
_SHARE_STEP = 1.25

# Matches e.g. LICENSE, LICENSE-APACHE-2.0, Licence.md and COPYING.LESSER, but not license.py.
_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][^.]*|[-_].*\d)?(\.(txt|md|rst|lesser|lib))?$"

# Matches a file's leading comments. Possessive quantifiers prevent stack overflow on long input.
_HEADER_PATTERN = (
    r'(?s)\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|""".*?"""|(?:#|//|--|;|%)[^\n]*+))++'
)

# Sentinel folder for null paths. It cannot collide: real folder names are empty or end in a slash.
_MISSING_PATH = "?"

# Matches a word or a version number. Terms are unigrams and bigrams of these tokens.
_WORD_PATTERN = r"\d++(?:\.\d++)*+|\p{L}++"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the applicable ``license`` and its origin for each ``(doc_id, path, text)`` row.

    ``templates`` are ``(license, text)`` pairs. They are matched against the full text of license
    files, the leading comments of other files, and any line that could reach ``min_cosine``. Among
    the passages that reach the threshold, the one with the largest overlap is selected.

    The output columns are ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` and
    ``stated_in`` (the path of the file that declares the license). ``origin`` is ``license file``,
    ``notice`` or ``inherited``. The last four columns are null if no license applies.

    All rows are preserved, including duplicates. Null text is treated as empty. Files with a null
    path do not inherit a license. Empty and ``.`` path segments are ignored. License files that
    match no template are ignored for inheritance. Ties are broken by license name, then path.
    Other columns are not read.
    """
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = (
        F.try_element_at(segments, F.lit(-1))
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
    )
    candidate_lines = _filter_candidate_lines(
        _build_postings(files.sparkSession, templates), min_cosine
    )
    lowercased = files.select(
        "doc_id", "path", F.lower(null_to_empty("text")).alias("text")
    )
    scanned = cut_lineage(
        lowercased.withColumn("lines", _tokenize_lines(F.col("text"))).select(
            "doc_id",
            "path",
            F.coalesce(
                _folder(segments, F.size(segments) - 1), F.lit(_MISSING_PATH)
            ).alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_passages(F.col("text"), is_license_file, candidate_lines).alias(
                "passages"
            ),
            F.monotonically_increasing_id().alias("file"),
        )
    )
    with scratch_tables(files.sparkSession) as materialize:
        passages = scanned.select("file", F.explode("passages").alias("text"))
        passages = passages.withColumn("passage", F.md5("text"))
        matches = materialize(match_templates(passages, templates, min_cosine))
        best_match = F.min(
            F.struct((-F.col("overlap")).alias("rank"), "license", "cosine")
        )
        by_file = skew_join(passages.drop("text"), matches, "passage").groupBy("file")
        file_matches = scanned.join(
            cut_lineage(by_file.agg(best_match.alias("own"))), "file", "left"
        )

    direct_match = F.col("own")
    origin = F.when(F.col("is_license_file"), "license file").otherwise("notice")
    finding = F.when(
        direct_match.isNotNull(), _build_finding(direct_match, origin)
    ).otherwise(F.col("inherited"))
    with_inherited = skew_join(
        file_matches, cut_lineage(_resolve_inherited_licenses(file_matches)), "folder"
    )
    return with_inherited.withColumn("finding", finding).select(
        "doc_id", "path", "finding.*"
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``cosine`` for each distinct ``passage`` with a match.

    ``overlap`` is the scalar projection of the passage's ``text`` vector onto the matched template.
    Terms are weighted by IDF across licenses. Out-of-vocabulary terms get the minimum IDF, the same
    as terms that appear in every license.

    Passages are shuffled once for deduplication. Their terms need no further shuffle.
    """
    postings = _build_postings(passages.sparkSession, templates)
    idf = F.broadcast(postings.select("term", "idf").coalesce(1).distinct())
    weight = F.col("tf") * F.coalesce(F.col("idf"), F.lit(1.0))
    unique_passages = passages.select("passage", "text").dropDuplicates(["passage"])
    terms = _terms(unique_passages, "passage").join(idf, "term", "left")
    vectors = _normalize_term_vectors(terms, "passage", weight)
    template_vectors = postings.select(
        "term", "template", "license", F.col("unit").alias("template_unit")
    )
    # Round so that ties do not depend on floating-point summation order.
    cosine = F.round(F.sum(F.col("unit") * F.col("template_unit")), 9)
    overlap = F.round(F.col("cosine") * F.col("norm"), 6).alias("overlap")
    best_match = F.min(
        F.struct((-F.col("cosine")).alias("rank"), "license", "cosine", overlap)
    )
    return (
        vectors.join(F.broadcast(template_vectors), "term")
        .groupBy("passage", "template", "license")
        .agg(cosine.alias("cosine"), F.max("norm").alias("norm"))
        .where(F.col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(best_match.alias("nearest"))
        .select("passage", "nearest.license", "nearest.cosine", "nearest.overlap")
    )


def _extract_passages(text: Column, is_license_file: Column, lines: Column) -> Column:
    """Return distinct passages: ``lines`` plus the header, or a license text and its paragraphs."""
    paragraphs_and_full_text = F.array_append(F.split(text, r"\n\s*\n"), text)
    header = F.array(F.regexp_extract(text, _HEADER_PATTERN, 0))
    blocks = F.when(is_license_file, paragraphs_and_full_text).otherwise(header)
    return F.array_remove(F.array_union(blocks, lines), "")


def _tokenize_lines(text: Column) -> Column:
    """Split text into an array of structs holding each line's ``text`` and ``terms``."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(line.alias("text"), _extract_terms(line).alias("terms")),
    )


def _filter_candidate_lines(postings: DataFrame, min_cosine: float) -> Column:
    """Return the text of the ``lines`` whose cosine upper bound reaches ``min_cosine``.

    By Cauchy-Schwarz, the squared cosine is at most the sum of the squared weights of the shared
    terms in the template's unit vector. It is therefore bounded by the sum, over the line's terms,
    of each term's maximum squared weight in any template.
    """
    exponent = F.ceil(F.log(_SHARE_STEP, F.max("unit") ** 2)).alias("power")
    buckets = (
        postings.groupBy("term")
        .agg(exponent)
        .groupBy("power")
        .agg(F.collect_list("term"))
    )
    # Build a SQL string to send all terms to the JVM in one call. Terms never need escaping.
    in_lists = {
        power: ", ".join(f"'{term}'" for term in terms)
        for power, terms in buckets.collect()
    }
    if not in_lists:
        return F.array().cast("array<string>")
    when_clauses = " ".join(
        f"WHEN term IN ({in_lists[power]}) THEN {_SHARE_STEP**power}D"
        for power in sorted(in_lists)
    )
    known_terms = f"array_distinct(filter(line.terms, term -> term IN ({', '.join(in_lists.values())})))"
    upper_bound = f"sqrt(aggregate({known_terms}, 0D, (total, term) -> total + CASE {when_clauses} END))"
    # The tolerance accounts for cosine rounding.
    return F.expr(f"filter(lines, line -> {upper_bound} >= {min_cosine - 1e-8}D).text")


def _extract_terms(lowercase_text: Column) -> Column:
    """Extract all unigrams and bigrams from lowercase text, keeping duplicates."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    normalized_text = F.replace(lowercase_text, F.lit("licence"), F.lit("license"))
    return let(
        F.regexp_extract_all(normalized_text, F.lit(_WORD_PATTERN), 0), append_bigrams
    )


def _terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` for each text and ``term``."""
    occurrences = texts.select(
        *keys, F.explode(_extract_terms(F.lower("text"))).alias("term")
    )
    return occurrences.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _normalize_term_vectors(terms: DataFrame, key: str, weight: Column) -> DataFrame:
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return terms.withColumn("norm", norm).withColumn("unit", weight / F.col("norm"))


def _build_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``idf`` and the L2-normalized weight ``unit`` for each ``template`` and ``term``."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may hold at most {MAX_TEMPLATE_CHARS} characters"
        )
    rows = [
        {"template": i, "license": x[0], "text": x[1]} for i, x in enumerate(templates)
    ]
    inline_rows = F.inline(
        array_literal(rows, "struct<template: long, license: string, text: string>")
    )
    terms = _terms(
        spark.range(1, numPartitions=1).select(inline_rows), "template", "license"
    )
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    idf = 1 + F.log(len(dict(templates)) / doc_freq)
    postings = _normalize_term_vectors(
        terms.withColumn("idf", idf), "template", F.col("tf") * F.col("idf")
    )
    return cut_lineage(postings)


def _folder(segments: Column, depth: Column) -> Column:
    """Join the first ``depth`` path segments into a folder path. The root is the empty string."""
    prefix = F.slice(segments, 1, F.greatest(depth, F.lit(0)))
    return F.array_join(F.array_append(prefix, ""), "/")


def _build_finding(match: Column, origin: Column) -> Column:
    fields = (
        match.license.alias("license"),
        match.cosine.alias("cosine"),
        origin.alias("origin"),
    )
    return F.struct(*fields, F.col("path").alias("stated_in"))


def _resolve_inherited_licenses(file_matches: DataFrame) -> DataFrame:
    """Return the finding each ``folder`` has ``inherited`` from its nearest license file, or null."""
    direct_match = F.col("own")
    ranked_finding = F.struct(
        direct_match.rank,
        _build_finding(direct_match, F.lit("inherited")).alias("finding"),
    )
    folder_licenses = (
        file_matches.where(F.col("is_license_file") & direct_match.isNotNull())
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min(ranked_finding).finding.alias("finding"))
    )
    folders = file_matches.select("folder").distinct()
    segments = F.split("folder", "/")
    ancestors = (
        folders.where(F.col("folder") != _MISSING_PATH)
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments) - 1)))
        .withColumn("ancestor", _folder(segments, F.col("depth")))
    )
    by_folder = skew_join(ancestors, folder_licenses, "ancestor").groupBy("folder")
    nearest = by_folder.agg(F.max_by("finding", "depth").alias("inherited"))
    return folders.join(nearest, "folder", "left")
