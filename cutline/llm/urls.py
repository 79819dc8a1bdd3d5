"""Glob-based allow and block rules for page URLs."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.functions.batches import apply_batch_udf
from cutline.llm.columns import array_literal, null_to_empty
from cutline.llm.wildcards import GlobAutomaton

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks the ``path`` prefix on a host and all its subdomains.

    Both host and path support the wildcards ``?`` and ``*``, which never match a slash. The path
    also supports ``**``, which does.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )
        if "/" in self.host or "**" in self.host:
            raise ValueError(f"A host cannot span a slash: {self.host!r}")

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.com/en/``."""
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """The glob that matches the :func:`canonical_url` of every URL this rule applies to."""
        host = self.host.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        return f"*.{host}/{self.path}**"


def canonical_url(host: Column, path: Column) -> Column:
    """Build ``.<host>/<path>``, so a dot precedes every host label and a slash ends the host."""
    return F.concat(F.lit("."), host, F.lit("/"), path)


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule takes precedence; ties go to block rules, then to the first by name.
    If none matches, ``rule`` is null and the verdict is ``default``. All rules are evaluated in a
    single pass over the full URL. No rows are dropped or shuffled, and existing columns with the
    same names are replaced.
    """
    rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    automaton = GlobAutomaton([rule.pattern for rule in rules])

    def find_first_match(urls: pa.Array) -> pa.Array:
        return pa.array(automaton.first_match(urls.to_pylist()), pa.int32())

    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    canonical = canonical_url(F.col("host"), F.col("path"))
    rule_index = apply_batch_udf(pages.sparkSession, find_first_match, canonical, "int")
    names = array_literal([rule.name for rule in rules], "string")
    verdicts = array_literal([rule.verdict for rule in rules], "string")
    verdict = F.coalesce(F.get(verdicts, rule_index), F.lit(default))
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns({"rule": F.get(names, rule_index), "verdict": verdict})
