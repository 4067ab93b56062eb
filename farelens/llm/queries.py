"""Queries that apply the operators to the ``documents``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.documents import sanitize_text, join_annotations
from farelens.llm.html_text import extract_text
from farelens.llm.jaccard_join import cluster_near_duplicates
from farelens.llm.line_dedup import compute_keep_bitmaps, apply_keep_bitmap
from farelens.llm.packing import tokenize_and_chunk, pack_chunks
from farelens.llm.pii import replace_personal_data
from farelens.llm.quality import assess_quality
from farelens.llm.randomness import generate_labelled_samples, train_randomness_model
from farelens.llm.secret_scan import RANDOM, find_secrets
from farelens.llm.sentence_pieces import encode_and_verify
from farelens.llm.token_batches import resolve_tokenizer_path
from farelens.llm.top_k import quantize, top_inner_products
from farelens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1

NEIGHBOURS = 5
QUERY_ID_STEP = 50

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents word by word into chunks, each with a checksum of its token IDs."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, path, END_OF_DOCUMENT, word_by_word=True)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 4,096 tokens."""
    chunks = build_training_chunks(read_documents(spark, data_dir), tokenizer_dir)
    return pack_chunks(chunks.drop("ids"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document and check that its token IDs decode to the original text."""
    path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_and_verify(
        read_documents(spark, data_dir).select("doc_id", "text"), path
    )
    n_ids = F.size("encoding.ids").cast("long").alias("n_ids")
    return encoded.select("doc_id", "encoding.ids", n_ids, "encoding.round_trip")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, verdict and probability of being good."""
    verdicts = assess_quality(read_documents(spark, data_dir)).verdicts
    signals = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select(
        "row_key.doc_id", *signals, "base_failed", "kept", "probability"
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that deduplication drops from each document and hash the remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduped_text = apply_keep_bitmap(sanitize_text("doc.text"), F.col("keep_runs"))
    return join_annotations(docs, compute_keep_bitmaps(docs)).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(deduped_text, 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    docs = read_documents(spark, data_dir)
    findings = find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    )

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.format_string("%s:%s:%s", s.kind, s.start, s.end)
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM)
    return findings.select(
        "doc_id",
        *map(count_spans, ["assign", "access", "hex"]),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    return replace_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Pages that match no rule are allowed."""
    return apply_url_rules(
        spark.read.parquet(f"{data_dir}/pages.parquet"),
        create_rule_table(spark, URL_RULES),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each page."""
    return extract_text(
        spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html")
    )
