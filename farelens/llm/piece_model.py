"""SentencePiece vocabulary loading and streaming Viterbi tokenization."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNKNOWN_PENALTY = 10

_PAIR_CACHE_SIZE = 2**19

# A path is a list: [score, last piece, end position, backpointer to the previous path].
Path = list
_SCORE, _PIECE, _END, _BEFORE = range(4)


class PieceModel:
    """A unigram or BPE model loaded from a serialized SentencePiece file.

    Both types tokenize by finding the best path through the lattice of pieces. A unigram path's
    score is the sum of its piece scores. A path is the BPE encoding if and only if applying the
    merges to each pair of adjacent pieces reproduces that pair, so a BPE transition scores zero
    when that holds and negative infinity otherwise.
    """

    def __init__(self, content: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=content)
        piece_types, trainer_spec = [], {}
        for field_number, value in _iter_protobuf_fields(content):
            if field_number == _PIECES_FIELD:
                piece_types.append(
                    dict(_iter_protobuf_fields(value)).get(_TYPE_FIELD, _NORMAL)
                )
            elif field_number == _TRAINER_FIELD:
                trainer_spec |= dict(_iter_protobuf_fields(value))
        model_type = trainer_spec.get(_TYPE_FIELD, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "The model must be unigram or BPE, without user or unused pieces."
            )

        normal_ids = [
            i for i, piece_type in enumerate(piece_types) if piece_type == _NORMAL
        ]
        self.ids = dict(
            zip(self.processor.id_to_piece(normal_ids), normal_ids, strict=True)
        )
        self._scores = dict(
            zip(self.ids, self.processor.get_score(normal_ids), strict=True)
        )
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._byte_ids = self.processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        self._stems = {
            piece[:end] for piece in self.ids for end in range(1, len(piece))
        }
        score_step = self._merge_step if model_type == _BPE else self._unigram_step
        self._step = lru_cache(_PAIR_CACHE_SIZE)(score_step)

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of normalized text, using byte fallback for unknown characters."""
        for piece in self.best_pieces(characters):
            if piece in self.ids:
                yield self.ids[piece]
            else:
                yield from (self._byte_ids[byte] for byte in piece.encode())

    def best_pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally as characters are read.

        The window holds the best path to each position where an incomplete piece may start, so its
        size is bounded by the longest piece. The final best path must extend one of these paths.
        Everything up to their common ancestor is therefore final, and is emitted and released
        from memory.
        """
        vocab = self.ids
        prefixes = self._stems
        score_step = self._step
        best_path: Path = [0.0, "", 0, None]
        window = [("", best_path)]
        next_commit = min_commit_interval = 16
        for end, character in enumerate(characters, 1):
            best_score, next_window = -math.inf, []
            for prefix, path in window:
                piece = prefix + character
                if piece in vocab or not prefix:
                    score = path[_SCORE] + score_step(path[_PIECE], piece)
                    if score > best_score:
                        best_score = score
                        best_path = [score, piece, end, path]
                if piece in prefixes:
                    next_window.append((piece, path))
            next_window.append(("", best_path))
            window = next_window
            if end == next_commit:
                ancestor = _find_common_ancestor([path for _, path in window])
                yield from _commit(ancestor)
                # Back off while the paths have not converged, to keep the search linear.
                next_commit = end + max(min_commit_interval, end - ancestor[_END])
        yield from _commit(best_path)

    def _unigram_step(self, prev_piece: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, prev_piece: str, piece: str) -> float:
        symbols = list(prev_piece + piece)
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else -math.inf
        )


def _find_common_ancestor(paths: list[Path]) -> Path:
    by_end = {path[_END]: path for path in paths}
    while len(by_end) > 1:
        parent = by_end.pop(max(by_end))[_BEFORE]
        by_end[parent[_END]] = parent
    return by_end.popitem()[1]


def _commit(path: Path) -> list[str]:
    """Return a path's pieces since the last commit and clear its backpointer."""
    pieces, node = [], path
    while node[_BEFORE] is not None:
        pieces.append(node[_PIECE])
        node = node[_BEFORE]
    path[_BEFORE] = None
    return pieces[::-1]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf field numbers and values, as SentencePiece doesn't expose the model type."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        has_more, bits = divmod(message[pos], 128)
        value = value | bits << shift
        shift = shift + 7
        pos = pos + 1
        if not has_more:
            return value, pos
