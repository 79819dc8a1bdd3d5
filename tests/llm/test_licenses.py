"""Test license scanning on a small file tree. The files and copyright holders are fictional."""

import math
import re
from collections import Counter

import pytest

from cutline.llm.license_texts import FULL_TEXTS, TEMPLATES
from cutline.llm.licenses import MIN_COSINE, match_templates, scan_licenses
from tests.llm.corpus import assert_no_python_udfs, with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_physical_plan

FILE_SCHEMA = "doc_id long, path string, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def make_commented_source(text, comment_prefix):
    return (
        "".join(f"{comment_prefix} {line}\n" for line in text.splitlines())
        + "\nprint(1)\n"
    )


BSD_FILE = "Copyright 2020 Nobody\nAll rights reserved.\n" + FULL_TEXTS["BSD-3-Clause"]
LATE_NOTICE = "# x\n" * 50_000 + "y\nLicensed under CC BY-NC 4.0."
LONG_GPL = (
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n" + "Other terms.\n" * 500
)

# Each case is (path, text) followed by the expected (license, origin, stated_in).
FILE_TREE_CASES = [
    ("a/LICENSE", FULL_TEXTS["MIT"], "MIT", "license file", "a/LICENSE"),
    ("a/x.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
    ("./a//b/c/deep.py", None, "MIT", "inherited", "a/LICENSE"),
    (
        "a/b/LICENSE",
        "Our own licence forbids Mondays.",
        "MIT",
        "inherited",
        "a/LICENSE",
    ),
    (
        "a/vendor/Copying.txt",
        BSD_FILE,
        "BSD-3-Clause",
        "license file",
        "a/vendor/Copying.txt",
    ),
    ("a/vendor/lib/y.c", "", "BSD-3-Clause", "inherited", "a/vendor/Copying.txt"),
    (
        "a/vendor2/y.c",
        "I renewed my license under the bridge.",
        "MIT",
        "inherited",
        "a/LICENSE",
    ),
    (
        "a/h.py",
        make_commented_source(FULL_TEXTS["Apache-2.0"], "#"),
        "Apache-2.0",
        "notice",
        "a/h.py",
    ),
    ("a/h.c", f"/* {FULL_TEXTS['GPL-2.0']} */\nint x;", "GPL-2.0", "notice", "a/h.c"),
    (
        "a/h.rs",
        make_commented_source(FULL_TEXTS["LGPL-3.0"], "//"),
        "LGPL-3.0",
        "notice",
        "a/h.rs",
    ),
    ("long", LATE_NOTICE, "CC-BY-NC-4.0", "notice", "long"),
    ("ab/x.py", "print(1)", None, None, None),
    (
        "c/license.py",
        "All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "notice",
        "c/license.py",
    ),
    ("c/x.py", "print(1)", None, None, None),
    ("d/LICENSE-B", FULL_TEXTS["ISC"], "ISC", "license file", "d/LICENSE-B"),
    ("d/LICENSE-A", FULL_TEXTS["ISC"], "ISC", "license file", "d/LICENSE-A"),
    ("d/站点.txt", "tie", "ISC", "inherited", "d/LICENSE-A"),
    ("e/COPYING", LONG_GPL, "GPL-3.0", "license file", "e/COPYING"),
    (None, "Released under the MIT Licence.", "MIT", "notice", None),
    (None, None, None, None, None),
    ("", "", None, None, None),
]


def assert_detected_licenses(spark, cases):
    rows = [
        (None if path is None else len(path), path, text) for path, text, *_ in cases
    ]
    files = with_conflicting_columns(
        make_df(spark, rows, FILE_SCHEMA), "license", "folder", "file", "passages"
    )
    result = scan_licenses(files)
    assert_no_python_udfs(result)
    actual = result.select("path", "license", "origin", "stated_in").collect()
    assert_same_rows(actual, [(path, *expected) for path, _, *expected in cases])


def test_notice_takes_precedence_over_nearest_license_file(spark):
    assert_detected_licenses(spark, FILE_TREE_CASES + FILE_TREE_CASES[:2])


def test_root_license_is_inherited_by_files_with_non_null_path(spark):
    root_license = (
        "LICENSE.md",
        FULL_TEXTS["MPL-2.0"],
        "MPL-2.0",
        "license file",
        "LICENSE.md",
    )
    descendants = [
        (path, "", "MPL-2.0", "inherited", "LICENSE.md")
        for path in ("x", "/x/y/z", "?/x")
    ]
    assert_detected_licenses(
        spark, [root_license, *descendants, (None, "", None, None, None)]
    )


def test_detects_notice_from_template_terms_alone(spark):
    cases = [
        ("LICENSE", FULL_TEXTS["MIT"], "MIT", "license file", "LICENSE"),
        (
            "line",
            "Some text.\nReleased under the CC-BY-SA 4.0",
            "CC-BY-SA-4.0",
            "notice",
            "line",
        ),
        (
            "header",
            "# CC\n# BY\n# NC\n# 4.0\nprint(1)",
            "CC-BY-NC-4.0",
            "notice",
            "header",
        ),
        ("a/LICENSE", "CC-BY-NC 4.0", "CC-BY-NC-4.0", "license file", "a/LICENSE"),
        ("a/x", "", "CC-BY-NC-4.0", "inherited", "a/LICENSE"),
    ]
    assert_detected_licenses(spark, cases)


def test_detects_every_line_matching_custom_template(spark):
    templates = [
        ("Friends", "Share freely among friends, never sell"),
        ("Home", "Nur für daheim"),
    ]
    words = "so share freely among friends never sell nur für daheim".split()
    lines = list(
        enumerate(
            " ".join(words[start:stop]) for stop in range(11) for start in range(stop)
        )
    )
    matches = match_templates(
        make_df(spark, lines, "passage long, text string"), templates, 0.5
    )
    files = make_df(
        spark, [(i, f"f{i}", f"first\n{line}") for i, line in lines], FILE_SCHEMA
    )
    actual = (
        scan_licenses(files, templates, 0.5)
        .select("doc_id", "license", "cosine")
        .dropna()
    )
    expected = matches.drop("overlap").collect()
    assert 0 < len(expected) < len(lines)
    assert_same_rows(actual.collect(), expected)


def test_empty_input(spark):
    assert_detected_licenses(spark, [])


def count_terms(text):
    words = re.findall(r"\d+(?:\.\d+)*|[a-z]+", text.lower())
    return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def test_cosine_similarities_match_reference(spark):
    license_freq = Counter(
        term for _, term in {(name, t) for name, x in TEMPLATES for t in count_terms(x)}
    )
    n_licenses = len(dict(TEMPLATES))

    def tfidf_unit_vector(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(n_licenses / license_freq.get(term, n_licenses)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vectors = [(name, tfidf_unit_vector(text)) for name, text in TEMPLATES]

    def find_best_match(text):
        term_weights = tfidf_unit_vector(text).items()
        cosine, name = max(
            (sum(w * vector.get(t, 0) for t, w in term_weights), n)
            for n, vector in template_vectors
        )
        return name, pytest.approx(cosine)

    texts = [f"Copyright 1999 Nobody. {text}" for text in FULL_TEXTS.values()]
    passages = make_df(spark, list(enumerate(texts)), "passage long, text string")
    actual = sorted(match_templates(passages, TEMPLATES, 0.5).collect())
    assert [(row.license, row.cosine) for row in actual] == list(
        map(find_best_match, texts)
    )
    assert [row.license for row in actual] == list(FULL_TEXTS)


def test_duplicate_passages_are_scored_once_without_shuffling_terms(spark):
    name, text = TEMPLATES[0]
    passages = make_df(spark, 3 * [("only", text)], "passage string, text string")
    matches = match_templates(passages.union(passages), TEMPLATES, MIN_COSINE)
    shuffles = [
        line
        for line in get_physical_plan(matches).splitlines()
        if "hashpartitioning" in line
    ]
    assert len(shuffles) == 1 and "term" not in shuffles[0]
    assert matches.select("passage", "license", "cosine").collect() == [
        ("only", name, 1.0)
    ]
