"""Batch tokenization within a Spark task, with bounded memory usage."""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

FOLDER_VARIABLE = "TOKENIZER_DIR"

_SLICE_BYTES = 12 * 2**20
_REMEMBERED_SEGMENTS = 1_500_000
_REMEMBERED_IDS = 12_000_000


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[FOLDER_VARIABLE], name)


def make_cached_loader[T](
    spark: SparkSession, path: str, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Return a loader that calls ``build`` on a vocabulary file's bytes and caches the result.

    The file is broadcast, as its size is independent of the corpus. Python workers reuse
    broadcasts across tasks, so the built object and its internal caches are reused too. A new
    worker rebuilds the object, so results never depend on this reuse.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def load() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["content"])
        return cache["built"]

    return load


def text_slices(texts: pa.Array) -> list[slice]:
    """Split a batch at row boundaries into similarly sized slices of a few megabytes of text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    total = end_offsets.max(initial=0) + 1
    starts = np.flatnonzero(
        np.diff(end_offsets * math.ceil(total / _SLICE_BYTES) // total, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


class SegmentEncoder:
    """Encodes pre-tokenized texts, deduplicating segments so that each is encoded only once.

    Tokens must not span segment boundaries. Since most words in a corpus repeat, the first
    segments seen, which include the frequent ones, are cached up to a fixed limit. Uncached
    segments are re-encoded in every batch that contains them.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode = encode
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token IDs for each text, given as a list of segments."""
        dict_encoded = pc.dictionary_encode(texts.values)
        cache_indices = self._places_of(dict_encoded.dictionary)
        is_new = cache_indices < 0
        new_segments = dict_encoded.dictionary.filter(is_new)
        cache_indices[is_new] = len(self._known) + np.arange(len(new_segments))
        ids = pa.concat_arrays([self._ids, self._encode(new_segments.to_pylist())])

        n_cacheable = (
            np.searchsorted(ids.offsets.to_numpy(), _REMEMBERED_IDS, side="right") - 1
        )
        cache_size = min(n_cacheable, _REMEMBERED_SEGMENTS)
        if cache_size > len(self._known):
            self._known, self._ids = (
                pa.concat_arrays([self._known, new_segments])[:cache_size],
                ids[:cache_size],
            )

        per_segment = ids.take(pc.take(cache_indices, dict_encoded.indices))
        return pa.ListArray.from_arrays(
            per_segment.offsets.take(texts.offsets), per_segment.values
        )

    def _places_of(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return each segment's index in the cache, or -1 for a cache miss.

        The hash table is built on the batch's segments. Building it on the cached segments would
        take several times as much memory as those segments themselves.
        """
        matches = pc.index_in(self._known, distinct_segments)
        indices = np.full(len(distinct_segments), -1, np.int32)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return indices
