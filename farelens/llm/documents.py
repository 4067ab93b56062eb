"""Column expressions for documents, and helpers for joining annotations back to them."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.sources.workspace import materialize_to_parquet


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def lines(text: Column) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return F.split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key() -> Column:
    """Build a join key from the id and a text hash, since ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each document, as the struct ``doc``, to the single annotation with its ``row_key``.

    The struct prevents name collisions with the caller's columns. Annotations grow with the
    corpus, so they are never broadcast; they are narrow, so a shuffle hash join avoids sorting the
    text. Materializing them first lets Spark split join keys skewed by many duplicate rows.
    """
    keyed_df = docs.select(F.struct("*").alias("doc"), row_key())
    return keyed_df.join(
        materialize_to_parquet(annotations_df, "findings").hint("shuffle_hash"),
        "row_key",
        how,
    )


def replace_document_text(annotated_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the output of ``join_annotations`` back into documents, replacing their text."""
    return annotated_df.select(
        F.col("doc").withField("text", text).alias("doc")
    ).select("doc.*")
