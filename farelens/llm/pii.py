"""Pseudonymize personal data (PII) with surrogate values that keep the text natural.

Covers email addresses, phone numbers, IPv4 and public IPv6 addresses, English street addresses,
card numbers, IBANs, US Social Security numbers, passwords and tokens in assignments, and names in
Latin, Cyrillic or Greek script.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.documents import replace_document_text
from farelens.llm.pii_detection import (
    normalize_mention,
    build_mention_pattern,
    mentions,
    extract_name_words,
)
from farelens.llm.surrogates import add_surrogates, format_like_mention
from farelens.sources.workspace import materialize_to_parquet

KEY_SETTING = "spark.farelens.surrogateSecret"


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace PII in each row's text with surrogates, preserving all rows, including duplicates.

    All mentions of an entity across the corpus get the same surrogate, formatted to match each
    mention's case and grouping. Distinct entities get distinct surrogates. Other text, null text
    and all other columns are unchanged. Only texts that contain PII are shuffled.

    ``key`` defaults to the Spark config ``spark.farelens.surrogateSecret``. If neither is set, a
    key is derived from all detected PII, so runs are reproducible but a different corpus gets
    different surrogates. Intermediate tables left in the shared directory contain raw PII, and the
    key appears in Spark's query plans. Protect both as you would the input.
    """
    text = F.col("doc.text")
    with_names = docs.select(
        F.struct("*").alias("doc"), extract_name_words(F.col("text")).alias("names")
    )
    mentions_col = mentions(text, F.col("names")).alias("mentions")
    row_id = F.monotonically_increasing_id().alias("row")
    annotated = materialize_to_parquet(
        with_names.select("*", mentions_col, row_id), "mentions"
    )
    has_pii = F.size("mentions") > 0

    exploded = annotated.select(
        "row", F.posexplode("mentions").alias("place", "mention")
    )
    normalized = exploded.select(
        "*", F.inline(F.array(normalize_mention(F.col("mention"))))
    )
    entities = materialize_to_parquet(
        normalized.select("kind", "value").distinct(), "entities"
    )
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or _derive_key(entities)
    with_surrogates = add_surrogates(normalized, entities, key)

    formatted = format_like_mention(
        *map(F.col, ["mention", "kind", "value", "surrogate"])
    )
    sorted_surrogates = F.sort_array(
        F.collect_list(F.struct("place", formatted.alias("text")))
    )
    replacements = with_surrogates.groupBy("row").agg(
        sorted_surrogates["text"].alias("inserts")
    )
    pii_docs = annotated.filter(has_pii).join(replacements.hint("shuffle_hash"), "row")

    segments = F.split(text, build_mention_pattern(F.col("names")))
    interleaved = F.zip_with(
        segments,
        "inserts",
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    pseudonymized = replace_document_text(pii_docs, F.array_join(interleaved, ""))
    return annotated.filter(~has_pii).select("doc.*").union(pseudonymized)


def _derive_key(entities: DataFrame) -> str:
    digests = [
        F.bit_xor(F.xxhash64(F.lit(salt), F.sha2("value", 256))) for salt in range(4)
    ]
    return ":".join(map(str, entities.agg(*digests).first()))
