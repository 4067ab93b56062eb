"""Pack tokenized documents into fixed-capacity training sequences.

Only documents longer than a sequence are split. Chunks are packed with the sum-of-squares bin
packing algorithm of Csirik, Johnson, Kenyon, Orlin, Shor and Weber (2006).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm.documents import sanitize_text
from farelens.llm.token_batches import SegmentEncoder, make_cached_loader, text_slices
from farelens.sources.workspace import materialize_to_parquet

SEQUENCE_TOKENS = 4096
CHUNKS_PER_SHARD = 32_768

_WORDS_PER_CALL = 256


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Null or empty text yields only the
    EOS token. Rows with null or duplicate ids are processed like any other document.

    Set ``word_by_word`` for a tokenizer that splits on whitespace and discards it. The token ids
    are the same, but repeated words are cached instead of being tokenized again.
    """

    def load_encoder(content: bytes) -> Callable[[pa.Array], pa.ListArray]:
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            _build_word_encoder(tokenizer)
            if word_by_word
            else _build_text_encoder(tokenizer)
        )

    get_encoder = make_cached_loader(docs.sparkSession, tokenizer_path, load_encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for row_slice in text_slices(texts):
                yield _build_chunk_batch(
                    doc_ids[row_slice],
                    get_encoder()(texts[row_slice]),
                    eos_id,
                    capacity,
                )
                # Arrow retains freed memory, and this worker stays alive while other stages run.
                pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Add a ``sequence_id`` and a gapless ``offset`` to rows with a ``length`` up to ``capacity``.

    Chunks are hashed evenly into shards regardless of their ids. Each shard is packed
    independently, which costs about one partially filled sequence per shard. Only lengths are
    shuffled to the shards. Existing ``sequence_id`` and ``offset`` columns are overwritten, and
    all other columns are preserved.
    """
    row_struct = F.struct("*").alias("whole")
    indexed = materialize_to_parquet(
        chunks.select(row_struct, F.monotonically_increasing_id().alias("row")),
        "pieces",
    )
    n_shards = max(1, math.ceil(indexed.count() / pieces_per_shard))

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("row", "ascending")])
        bins, offsets = sum_of_squares_packing(shard["length"].to_pylist(), capacity)
        sequence_ids = bins * n_shards + key[0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = indexed.select(
        "row", "whole.length", F.pmod(F.xxhash64("row"), n_shards).alias("shard")
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    packed_row = F.col("whole")
    for name in ("sequence_id", "offset"):
        packed_row = packed_row.withField(name, F.col(name))
    return (
        indexed.join(assignments, "row")
        .select(packed_row.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Combine packed chunks into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def sum_of_squares_packing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset.

    Let N(g) be the number of open bins with remaining capacity (gap) g. Each item goes into the
    bin that minimizes the sum of N(g)^2, with ties broken by best fit. This keeps many gap sizes
    available, so later items tend to fit exactly. A new bin is opened only if no open bin has room.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity, np.int32)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    n_bins = 0
    for i, length in enumerate(lengths):
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A length must lie between 1 and {capacity}, unlike {length}."
            )
        new_gaps = np.flatnonzero(gap_counts[length:] > 0)
        if len(new_gaps):
            # The old gap's count drops, and the new gap's rises unless the bin is now full.
            deltas = 2 * (gap_counts[new_gaps] - gap_counts[new_gaps + length]) + (
                new_gaps > 0
            )
            new_gap = int(new_gaps[deltas.argmin()])
            gap_counts[new_gap + length] -= 1
            bin_id = bins_by_gap[new_gap + length].pop()
        else:
            new_gap, bin_id = capacity - length, n_bins
            n_bins += 1
        if new_gap:
            gap_counts[new_gap] += 1
            bins_by_gap[new_gap].append(bin_id)
        bins[i], offsets[i] = bin_id, capacity - new_gap - length
    return bins, offsets


def _build_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    def encode(texts: pa.Array) -> pa.ListArray:
        ids = (_ids(tokenizer, text.as_py()) for text in texts)
        return pa.array(ids, pa.list_(pa.int32()), size=len(texts))

    return encode


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    # Batch many words per tokenizer call, delimited by newlines, which words never contain.
    tokenizer.add_special_tokens(["\n"])
    delimiter_id = tokenizer.token_to_id("\n")

    def encode_words(words: list[str]) -> pa.ListArray:
        inputs = ("\n".join(batch) + "\n" for batch in batched(words, _WORDS_PER_CALL))
        ids = np.fromiter(
            chain.from_iterable(_ids(tokenizer, text) for text in inputs), np.int32
        )
        end_offsets = np.flatnonzero(ids == delimiter_id) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), ids[ids != delimiter_id]
        )

    encoder = SegmentEncoder(encode_words)
    return lambda texts: encoder(pc.ascii_split_whitespace(texts.cast(pa.string())))


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _build_chunk_batch(
    doc_ids: pa.Array, ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1

    n_chunks = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_index = (
        np.arange(len(doc_index)) - (np.cumsum(n_chunks) - n_chunks)[doc_index]
    )
    chunk_lengths = np.minimum(
        capacity, doc_lengths[doc_index] - chunk_index * capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * capacity,
            "length": chunk_lengths,
            "ids": [
                chunk.tobytes()
                for chunk in np.split(flat_ids, np.cumsum(chunk_lengths)[:-1])
            ],
        }
    )
