"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return null_to_empty("text").cast("binary")


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate ``text`` after ``n_words`` words. It must contain at least that many."""
    return F.regexp_substr(
        text, F.format_string(rf"\A(?:{_SPACE}*+{_WORD}+){{%d}}+", n_words)
    )


def in_fold(doc_id: Column, fold: int, n_folds: int = 5) -> Column:
    """Check if the decimal id's CRC-32 modulo ``n_folds`` is ``fold``. False for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst would otherwise inline it into any lambda in ``body`` and evaluate it per element.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call and parsed once per plan."""
    return F.from_json(
        F.lit(json.dumps(values)), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def row_hash(row: Column) -> Column:
    """Hash a value of any type, including one containing maps, for deterministic tie-breaking."""
    return F.xxhash64(row.cast("string"))


def cast_to_stored_type(key: Column, stored_df: DataFrame, name: str) -> Column:
    """Cast a struct key to the type of column ``name`` in a stored table.

    Writing a table makes all struct fields nullable. A join on mismatched types would add an
    implicit cast and cause an extra shuffle.
    """
    return key.cast(stored_df.schema[name].dataType).alias(name)


def quoted(name: str) -> Column:
    """Reference a column by name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def unpack_row(df: DataFrame, new_cols: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, replacing fields with the same names.

    Operators wrap their input in this struct to avoid name collisions with their internal columns.
    """
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in fields),
        *(column.alias(name) for name, column in new_cols.items()),
    )
