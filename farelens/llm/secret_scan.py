"""Detect passwords, access keys and other secrets in text, in one scan without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from farelens.llm.documents import sanitize_text
from farelens.llm.randomness import CHARACTER, RandomnessModel

# Secrets with a recognizable format, as kind -> (regex, minimum length of capture group 1).
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
RANDOM = "random"

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_bits: float = 12.0,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start`` and ``end``).

    Each regex in ``PATTERNS`` yields its leftmost non-overlapping matches. A span covers the whole
    match, so an assignment runs from its keyword to the end of its value. A ``random`` span is
    added for any run of at least ``min_length`` key characters whose log2 likelihood ratio (random
    vs. ordinary) is at least ``min_bits``, unless the pattern matches already cover it.

    Offsets are in code points, and ends are exclusive. Spans are sorted by start, with ties broken
    by the order in which the kinds are defined. Null or empty text has no spans. Rows with null
    IDs and duplicate rows are also scanned.
    """
    candidate_pattern = re.compile(f"{CHARACTER}{{{min_length},}}")

    def find_spans(text: str) -> list[tuple[str, int, int]]:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_group_length) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_group_length
        ]
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        spans += [
            (RANDOM, *match.span())
            for match in candidate_pattern.finditer(text)
            if 0 in covered[match.start() : match.end()]
            and model.bits(match[0]) >= min_bits
        ]
        return sorted(spans, key=lambda span: span[1])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(
                [find_spans(text.as_py()) for text in batch["text"]], pa.list_(_SPAN)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>"
    )
    return texts.mapInArrow(scan_batches, schema)
