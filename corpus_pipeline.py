"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, regardless of column names. Every stage accepts
null ids and texts of any length, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.jaccard_join import drop_near_duplicates
from farelens.llm.line_dedup import drop_shared_lines
from farelens.llm.packing import assemble_sequences, pack_chunks
from farelens.llm.pii import replace_personal_data
from farelens.llm.quality import filter_quality_documents
from farelens.llm.queries import read_documents, build_training_chunks
from farelens.session import get_submit_session
from farelens.sources.workspace import new_temp_path, temporary_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents. Does not deduplicate."""
    return filter_quality_documents(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each only in the document with the largest id.

    No rows are dropped, and null texts stay null.
    """
    return _refresh_char_count(drop_shared_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates.

    Repeated rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null texts stay null."""
    return _refresh_char_count(replace_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids, assigned sequence and offset within it.

    Every row is packed, including duplicates. A null or empty text becomes a single end token.
    """
    packed_df = pack_chunks(build_training_chunks(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_temp_path(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(get_submit_session(), arguments.tables)).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
