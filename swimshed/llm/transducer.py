"""A SentencePiece model as a weighted finite-state transducer from text to piece ids.

The transducer is a cascade: the normaliser marks word starts; a trie maps strings to pieces, with a byte fallback arc
for unknown characters; and the weights select the best path. In a unigram model, a piece's weight is its negated
score. In a BPE model, weights apply to adjacent pairs of pieces and are infinite if merging would not produce that
pair, so the shortest path is the BPE segmentation (Cognetta and Okazaki, "Tokenization as Finite-State
Transduction", 2024).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from swimshed.llm.batches import flatten_to_bytes, expand_ranges

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_BLANKS = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_WORD_START = "▁"
_FALLBACK_PENALTY = 10
_MAX_CACHED_PAIRS = 1_000_000


class Transducer:
    """A compiled model file. It must use byte fallback, and have no character map or user-defined pieces."""

    def __init__(self, model_file: str):
        fields = list(_fields(Path(model_file).read_bytes()))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normaliser = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALISER)
        )
        kinds = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_WHITESPACE_AS_SUFFIX)
            or normaliser.get(_CHARACTER_MAP)
            or (kinds == _BYTE).sum() != 256
            or not np.isin(kinds, (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)).all()
        ):
            raise ValueError(
                f"{model_file} is not a plain unigram or BPE model with byte fallback"
            )
        self.is_bpe = model_type == _BPE
        self.prefix = " " * normaliser.get(_DUMMY_PREFIX, 1)
        self.squeezes_blanks = bool(normaliser.get(_SQUEEZE_BLANKS, 1))
        self.is_control = kinds == _CONTROL
        self.is_normal = kinds == _NORMAL

        texts = [piece[_TEXT].decode().replace(_WORD_START, " ") for piece in pieces]
        piece_bytes = [_piece_to_bytes(text, kind) for text, kind in zip(texts, kinds)]
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.byte_ids = np.array(
            sorted(np.flatnonzero(kinds == _BYTE), key=piece_bytes.__getitem__),
            np.int32,
        )
        # A sentinel id just past the vocabulary marks both the byte fallback arc and the start of a path.
        self.fallback = len(pieces)
        self.texts = [*texts, ""]
        costs = np.array(
            [-struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        normal_ids = np.flatnonzero(self.is_normal).tolist()
        self.merge_order = {
            texts[piece_id]: float(costs[piece_id]) for piece_id in normal_ids
        }
        self.weights = np.append(costs, costs.max() + _FALLBACK_PENALTY) * (
            not self.is_bpe
        )
        self._build_trie({piece_bytes[piece_id]: piece_id for piece_id in normal_ids})
        self._pair_weights: dict[int, float] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as ids, splitting at boundaries no piece can span and tokenizing each distinct segment once."""
        data, offsets = flatten_to_bytes(self._normalised(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.spanned[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        distinct = segments.dictionary_encode()
        paths = self._shortest_paths(*flatten_to_bytes(distinct.dictionary)).take(
            distinct.indices
        )
        return pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(boundaries, offsets)), paths.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids back into text."""
        flat_ids = ids.flatten()
        if (
            flat_ids.null_count
            or len(flat_ids)
            and not 0
            <= pc.min(flat_ids).as_py()
            <= pc.max(flat_ids).as_py()
            < self.fallback
        ):
            raise ValueError(f"piece ids must lie between 0 and {self.fallback - 1}")
        data, offsets = flatten_to_bytes(self.spellings.take(flat_ids))
        bounds = offsets[
            np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy()))
        ]
        first_pieces = np.append(flat_ids.to_numpy(), 0)[
            np.searchsorted(offsets, bounds[:-1], side="right") - 1
        ]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        )
        prefixes = (
            self.prefix if is_normal else ""
            for is_normal in self.is_normal[first_pieces]
        )
        return pa.array(map(str.removeprefix, texts, prefixes), pa.string())

    def _normalised(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self.squeezes_blanks:
            texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), " {2,}", " ")
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, _WORD_START, " "), 0, 0, self.prefix
        )
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def _build_trie(self, vocab: dict[bytes, int]) -> None:
        """Build the vocabulary trie. Transition i consumes a byte and leads to state i + 1, which may emit a piece."""
        transitions: dict[int, int] = {}
        outputs = {}
        self.spanned = np.zeros((256, 256), bool)
        self.spanned[:, 0x80:0xC0] = True
        for piece_bytes, piece_id in vocab.items():
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            outputs[state] = piece_id
        for left, right in {
            pair for piece_bytes in vocab for pair in zip(piece_bytes, piece_bytes[1:])
        }:
            self.spanned[left, right] = True
        self.transitions = pd.Index(list(transitions), np.int64)
        self.outputs = np.array(
            [outputs.get(state, -1) for state in range(len(transitions) + 1)]
        )

    def _compose(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Build the lattice of (start, end, piece id) arcs by traversing the trie from all positions at once."""
        char_offsets = np.flatnonzero(np.append(data, 0) & 0xC0 != 0x80).astype(
            np.int32
        )
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_offsets[:-1]] = char_offsets[1:]
        arcs, starts = [], char_offsets[:-1]
        ends = starts
        states = np.zeros(len(starts), np.int64)
        while len(starts):
            states = self.transitions.get_indexer(256 * states + data[ends]) + 1
            ends = ends + 1
            matched = np.flatnonzero(self.outputs[states] >= 0)
            arcs.append(
                np.array(
                    [starts[matched], ends[matched], self.outputs[states[matched]]],
                    np.int32,
                )
            )
            char_ends[starts[matched][char_ends[starts[matched]] == ends[matched]]] = 0
            active = np.flatnonzero((states > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        unknown = np.flatnonzero(char_ends)
        arcs.append(
            np.array(
                [unknown, char_ends[unknown], np.full(len(unknown), self.fallback)],
                np.int32,
            )
        )
        return np.concatenate(arcs, axis=1)

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the ids on each input's shortest (Viterbi) path, relaxing all lattices together, column by column.

        Tracking one piece per position is sufficient because a prefix has only one BPE segmentation.
        """
        lengths = np.diff(offsets)
        depth = expand_ranges(np.zeros_like(lengths), lengths).astype(np.int32)
        starts, ends, piece_ids = self._compose(data, np.repeat(offsets[1:], lengths))
        column = depth[ends - 1].astype(np.min_scalar_type(lengths.max(initial=0)))
        distance = np.full(len(data) + 1, np.inf)
        last_piece = np.full(len(data) + 1, self.fallback)
        backpointers = np.zeros(len(data) + 1, np.int32)
        for arcs in np.split(
            np.argsort(column, kind="stable"), np.cumsum(np.bincount(column))[:-1]
        ):
            start = starts[arcs]
            end = ends[arcs]
            piece_id = piece_ids[arcs]
            has_predecessor = depth[start] > 0
            weight = (
                np.where(has_predecessor, distance[start], 0) + self.weights[piece_id]
            )
            if self.is_bpe:
                weight += self._neighbour_weights(
                    np.where(has_predecessor, last_piece[start], self.fallback),
                    piece_id,
                )
            np.minimum.at(distance, end, weight)
            is_best = weight == distance[end]
            backpointers[end[is_best]], last_piece[end[is_best]] = (
                start[is_best],
                piece_id[is_best],
            )

        ids = np.full(len(data), -1, np.int32)
        positions = offsets[1:]
        while len(positions):
            start = backpointers[positions]
            is_fallback = last_piece[positions] == self.fallback
            ids[start] = last_piece[positions]
            if is_fallback.any():
                unknown = expand_ranges(
                    start[is_fallback], (positions - start)[is_fallback]
                )
                ids[unknown] = self.byte_ids[data[unknown]]
            positions = start[depth[start] > 0]
        token_starts = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets).astype(np.int32), ids[token_starts]
        )

    def _neighbour_weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the weights of adjacent piece pairs, cached on first use because there are too many to precompute."""
        codes, pairs = pd.factorize(left * len(self.texts) + right)
        cache, pairs = self._pair_weights, pairs.tolist()
        if len(cache) > _MAX_CACHED_PAIRS:
            cache.clear()
        weights = np.fromiter(map(cache.get, pairs, repeat(np.nan)), float)
        for i in np.flatnonzero(np.isnan(weights)).tolist():
            texts = (
                self.texts[piece_id] for piece_id in divmod(pairs[i], len(self.texts))
            )
            weights[i] = cache[pairs[i]] = (
                0.0 if self._stay_side_by_side(*texts) else np.inf
            )
        return weights[codes]

    def _stay_side_by_side(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right` yields the same two pieces. Either may be empty."""
        get_rank = self.merge_order.get
        symbols = list(left + right)
        ranks = list(
            map(get_rank, map(str.__add__, symbols, symbols[1:]), repeat(np.inf))
        )
        while (best_rank := min(ranks, default=np.inf)) < np.inf:
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(symbols[i] + symbols[i + 1], np.inf)
        return symbols == [text for text in (left, right) if text]


def _piece_to_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {_NORMAL: text, _UNKNOWN: " ⁇ ", _CONTROL: ""}[kind].encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
