"""Tests for document chunking and sequence packing."""

import math
import mmap
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelens.llm import queries, token_batches
from farelens.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    sum_of_squares_packing,
)
from farelens.llm.token_batches import SegmentEncoder, resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_colliding_columns,
)
from tests.support import assert_rows, frame, collect_rows


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def check_sequence_lengths(layout, capacity):
    """Assert that sequences are contiguous and within capacity, and return their lengths."""
    sequence_lengths = defaultdict(int)
    placements = collect_rows(layout.select(["sequence_id", "offset", "length"]))
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_sample_document_packing_is_near_optimal(spark, data_dir):
    layout = queries.packing_layout(spark, data_dir).toArrow()
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")
    chunks = reference_chunks(docs, queries.WORD_TOKENIZER, 4096)
    assert_rows(
        layout.select(range(5)), [(*fields, zlib.crc32(ids)) for *fields, ids in chunks]
    )
    sequence_lengths = check_sequence_lengths(layout, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_token_ids_match_reference_tokenizer(spark, name, word_by_word):
    rows = [*make_edge_case_rows(), (8, "a " * 99), (9, "a " * 100)]
    docs_df = add_colliding_columns(documents(spark, rows)).coalesce(2)
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(name), 1, 100, word_by_word
    )
    assert_rows(chunks_df, reference_chunks(rows, name, 100))


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_cost(gaps, bin_index, length):
        gap_counts = Counter(
            gap - length * (i == bin_index) for i, gap in enumerate(gaps)
        )
        return sum(n * n for gap, n in gap_counts.items() if gap), gaps[bin_index]

    gaps = []
    for length, bin_index, offset in zip(
        lengths, *sum_of_squares_packing(lengths, 12), strict=True
    ):
        candidate_costs = [
            compute_cost(gaps, i, length) for i, gap in enumerate(gaps) if gap >= length
        ]
        if candidate_costs:
            assert compute_cost(gaps, bin_index, length) == min(candidate_costs)
        else:
            assert bin_index == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[bin_index]
        gaps[bin_index] -= length


def test_prefers_varied_gap_sizes_over_best_fit():
    bins, _ = sum_of_squares_packing([7, 6, 6, 6, 2], 10)
    assert bins[-1] != 0


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        sum_of_squares_packing([length], 10)


def test_spreads_hot_key_across_shards_with_little_padding(spark, as_if_large):
    rng = random.Random(1)
    rows = [(7, rng.randint(1, 64), "mine", "old") for _ in range(3000)]
    chunks_df = frame(
        spark, "doc_id long, length long, row string, offset string", rows
    )
    layout = pack_chunks(chunks_df, capacity=128, pieces_per_shard=500).toArrow()
    assert_rows(layout.select(range(3)), [row[:3] for row in rows])
    sequence_lengths = check_sequence_lengths(layout, 128)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 128 + 2 * 6
    shard_sizes = Counter(
        sequence_id % 6 for sequence_id in layout["sequence_id"].to_pylist()
    )
    assert max(shard_sizes.values()) < 600


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = documents(spark, make_edge_case_rows(3000)).coalesce(1)
    packed_df = pack_chunks(queries.build_training_chunks(docs_df))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(row.ids) for row in chunks
    )
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_reencodes_segments_beyond_cache_limit(monkeypatch):
    monkeypatch.setattr(token_batches, "_REMEMBERED_SEGMENTS", 2)
    cache_misses = []

    def encode(segments):
        cache_misses.extend(segments)
        return pa.array(
            [list(text.encode()) for text in segments], pa.list_(pa.int32())
        )

    encoder = SegmentEncoder(encode)
    for _ in range(2):
        token_ids = encoder(pa.array([["a", "bb", "a"], [], ["c", "c"]]))
        assert list(map(bytes, token_ids.to_pylist())) == [b"abba", b"", b"cc"]
    assert cache_misses == ["a", "bb", "c", "c"]


def test_batch_allocations_are_bounded_relative_to_cache_size():
    def encode(segments):
        return pa.array([[int(text)] for text in segments], pa.list_(pa.int32()))

    encoder = SegmentEncoder(encode)
    pool = pa.default_memory_pool()
    warmup_batch = pa.array([list(map(str, range(300_000)))])
    cache_bytes = warmup_batch.nbytes + 2 * encoder(warmup_batch).nbytes
    allocated_before = pool.total_bytes_allocated()
    token_ids = encoder(
        pa.array([["400000", "7", "400000"], [], ["0", "500000", "299999"]])
    )
    assert token_ids.to_pylist() == [[400_000, 7, 400_000], [], [0, 500_000, 299_999]]
    assert pool.total_bytes_allocated() - allocated_before < 3 * cache_bytes


def test_tokenization_task_releases_unused_memory(spark, monkeypatch):
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    # Run the task in this process so that its memory usage can be measured.
    docs_df = documents(spark, [(1, "")])
    pool = pa.default_memory_pool()
    monkeypatch.setattr(type(docs_df), "mapInArrow", lambda df, func, schema: func)
    task = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(queries.WORD_TOKENIZER), 1, word_by_word=True
    )
    batch = pa.record_batch(
        {"doc_id": range(2000), "text": [generate_text(900, 1)] * 2000}
    )
    pool.release_unused()
    assert sum(map(len, task([batch]))) == 2000
    rss_after_task = get_rss_bytes()
    pool.release_unused()
    assert rss_after_task - get_rss_bytes() < batch.nbytes
