"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices.

Only line hashes are sorted. The result is a run-length encoded bitmap per document, which can be
stored, inspected and applied to the text later.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.documents import (
    ascii_lower,
    let,
    lines,
    row_key,
    sanitize_text,
    join_annotations,
    replace_document_text,
)
from farelens.session import get_shuffle_partitions
from farelens.sources.workspace import materialize_to_parquet


def compute_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    A line's deduplication key is the line trimmed of ASCII whitespace, with A to Z lowercased. A
    key of at least ``min_length`` characters that occurs in at least ``min_documents`` documents
    is kept only in the document with the largest id, which retains all its occurrences.

    Returns ``row_key``, ``n_lines``, ``n_dropped`` and ``keep_runs``: the bitmap's runs of ones,
    each with a zero-based start line and a length. Null or empty text counts as one empty line,
    which is kept. Rows that share an id count as one document, a null id is the smallest, and
    duplicate rows share one bitmap.
    """

    def hash_line(line: Column) -> Column:
        return let(
            F.btrim(line, F.lit(string.whitespace)),
            lambda key: F.when(
                F.length(key) >= min_length, F.unhex(F.md5(ascii_lower(key)))
            ),
        )

    hashes = F.transform(lines(sanitize_text()), hash_line).alias("hashes")
    hashed = materialize_to_parquet(docs.select(row_key(), hashes), "line-hashes")
    occurrences = hashed.select(
        "row_key", F.posexplode("hashes").alias("position", "hash")
    )
    duplicates = _find_duplicate_occurrences(
        occurrences.filter("hash IS NOT NULL"), min_documents
    )

    per_document = (
        hashed.select("row_key", F.size("hashes").alias("n_lines"))
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy("row_key")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.collect_set("position")).alias("dropped"),
        )
    )
    return per_document.select(
        "row_key",
        F.col("n_lines").cast("long"),
        F.size("dropped").cast("long").alias("n_dropped"),
        _compute_keep_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
    )


def apply_keep_bitmap(text: Column, keep_runs: Column) -> Column:
    """Keep only the lines in ``keep_runs``, which must have been computed from the same text."""

    def filter_lines(all_lines: Column) -> Column:
        runs = F.transform(
            keep_runs, lambda run: F.slice(all_lines, run.start + 1, run.length)
        )
        return F.array_join(F.flatten(runs), "\n")

    return let(lines(text), filter_lines)


def drop_shared_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return every document without the duplicate lines found by ``compute_keep_bitmaps``.

    Text with no dropped lines, including null text, is unchanged. If every line is dropped, the
    text becomes an empty string.
    """
    changes = compute_keep_bitmaps(docs, min_length, min_documents).filter(
        "n_dropped > 0"
    )
    runs = F.col("keep_runs")
    text = F.when(runs.isNull(), F.col("doc.text"))
    return replace_document_text(
        join_annotations(docs, changes, "left"),
        text.otherwise(apply_keep_bitmap(F.col("doc.text"), runs)),
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the occurrences of each shared key outside its top-ranked document.

    Keys can be heavily skewed (one line may occur in a third of all documents), so they are first
    salted by document id. Only the top ``min_documents`` documents per salt can affect the result,
    so only those are merged and ranked again.
    """
    n_salts = get_shuffle_partitions(occurrences.sparkSession)
    rank = F.col("document_rank")
    salted = _rank_documents(occurrences, F.pmod(F.hash("row_key.doc_id"), n_salts))
    flagged = salted.withColumn("leads", rank <= min_documents)
    merged = _rank_documents(
        flagged, F.when(F.col("leads"), -1).otherwise(F.col("stripe"))
    )

    n_documents = F.max(rank).over(Window.partitionBy("hash", "stripe"))
    is_duplicate = ~F.col("leads") | ((rank > 1) & (n_documents >= min_documents))
    return (
        merged.withColumn("is_later", is_duplicate)
        .filter("is_later")
        .select("row_key", "position")
    )


def _rank_documents(occurrences: DataFrame, salt: Column) -> DataFrame:
    """Range-partition by hash and salt, then dense-rank each group's documents by descending id."""
    doc_order = F.desc("row_key.doc_id")
    sorted_occurrences = (
        occurrences.withColumn("stripe", salt)
        .repartitionByRange("hash", "stripe")
        .sortWithinPartitions("hash", "stripe", doc_order, "position")
    )
    window = Window.partitionBy("hash", "stripe").orderBy(doc_order)
    return sorted_occurrences.withColumn("document_rank", F.dense_rank().over(window))


def _compute_keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")),
    )
    return F.filter(runs, lambda run: run.length > 0)
