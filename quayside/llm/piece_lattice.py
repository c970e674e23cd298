"""Segmenting a batch of text into SentencePiece pieces with a suffix array.

The batch is indexed once. All occurrences of a piece then form one range of the suffix array, found
by binary search, and each is an edge of the lattice. The edges are relaxed in position order, which
records the last piece of the selected path to every position for backtracking.

All operations use UTF-8 bytes, with a plain space in place of SentencePiece's space symbol.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import slice_batches, concat_ranges, split_on_terminator

BPE = "bpe"
UNIGRAM = "unigram"

# Neither byte occurs in UTF-8, so no piece spans the first and every suffix sorts below the second.
_SEPARATOR = b"\xfe"
_MAX_BYTE_SENTINEL = b"\xff"

# Bytes of text indexed per batch. The lattice uses roughly 400 times as much memory.
_INDEX_BYTES = 192 * 1024

_MAX_CACHED_PAIRS = 500_000
_START = -1


class Segmenter:
    """Encodes words with a fixed vocabulary within a single task.

    ``pieces`` maps each piece to its id and score. ``byte_ids`` holds the 256 byte fallback ids,
    used for characters that have no piece.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        algorithm: str,
    ) -> None:
        self._relax = {BPE: self._relax_merges, UNIGRAM: self._relax_scores}[algorithm]
        self._texts = {piece_id: text for text, (piece_id, _) in pieces.items()}
        self._scores = {text: score for text, (_, score) in pieces.items()}
        self._byte_ids = np.array(byte_ids)
        self._ids = np.array([pieces[text][0] for text in sorted(pieces)])
        encoded = [text.encode() for text in sorted(pieces)]
        self._upper_bounds = np.array([piece + _MAX_BYTE_SENTINEL for piece in encoded])
        self._lower_bounds = np.array(encoded, self._upper_bounds.dtype)
        self._lengths = np.ones(max(self._ids.max(), *byte_ids) + 1, np.int64)
        self._lengths[self._ids] = list(map(len, encoded))
        self._stay_apart: dict[int, bool] = {}

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of each word."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for batch in slice_batches([words.cast(pa.binary())], _INDEX_BYTES):
            text = _SEPARATOR.join(batch.to_numpy(zero_copy_only=False)) + _SEPARATOR
            ids = self._path(self._relax(self._edges(text), len(text)))
            parts.append(split_on_terminator(ids, self._byte_ids[_SEPARATOR[0]]))
        return pa.concat_arrays(parts)

    def _edges(self, text: bytes) -> Iterable[tuple[int, int, int]]:
        """Return (start, end, id) of every piece in ``text``, sorted by end, then longest first."""
        # No search looks past the longest piece, so suffixes are compared only that far.
        prefix_dtype = self._upper_bounds.dtype
        suffixes = np.ndarray(
            len(text),
            prefix_dtype,
            text + _SEPARATOR * prefix_dtype.itemsize,
            strides=(1,),
        )
        suffix_array = np.argsort(suffixes)
        sorted_suffixes = suffixes[suffix_array]
        first_match = np.searchsorted(sorted_suffixes, self._lower_bounds)
        match_counts = (
            np.searchsorted(sorted_suffixes, self._upper_bounds) - first_match
        )
        starts, ids = suffix_array[concat_ranges(first_match, match_counts)], np.repeat(
            self._ids, match_counts
        )

        start_counts, end_counts = (
            np.bincount(positions, minlength=len(text))
            for positions in (starts, starts + self._lengths[ids])
        )
        uncovered = np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)
        starts = np.append(starts, uncovered)
        ids = np.append(ids, self._byte_ids[np.frombuffer(text, np.uint8)[uncovered]])

        ends = starts + self._lengths[ids]
        order = np.argsort(ends * len(text) + starts)
        return zip(
            *(memoryview(column[order]) for column in (starts, ends, ids)), strict=True
        )

    def _relax_scores(
        self, edges: Iterable[tuple[int, int, int]], size: int
    ) -> list[int | None]:
        """Unigram (Viterbi): select an edge if it improves the best path score at its end."""
        last_piece = [None] * (size + 1)
        best_scores = [0.0] + [-math.inf] * size
        for start, end, piece_id in edges:
            path_score = best_scores[start] + self._scores.get(
                self._texts.get(piece_id), 0.0
            )
            if path_score > best_scores[end]:
                best_scores[end], last_piece[end] = path_score, piece_id
        return last_piece

    def _relax_merges(
        self, edges: Iterable[tuple[int, int, int]], size: int
    ) -> list[int | None]:
        """BPE: select an edge if merging leaves its piece and the previous piece unchanged.

        A segmentation matches the BPE output if and only if this holds for all its adjacent pieces
        (Berglund and van der Merwe, 2023), so exactly one edge is selected at each character.
        """
        if len(self._stay_apart) > _MAX_CACHED_PAIRS:
            self._stay_apart.clear()
        last_piece = [_START] + [None] * size
        pair_cache = self._stay_apart
        id_count = len(self._lengths)
        for start, end, piece_id in edges:
            if last_piece[end] is None:
                pair_key = last_piece[start] * id_count + piece_id
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._survive_merging(
                        last_piece[start], piece_id
                    )
                if is_compatible:
                    last_piece[end] = piece_id
        return last_piece

    def _survive_merging(self, previous_id: int, piece_id: int) -> bool:
        """Return whether merging two pieces' characters, best score first, reproduces the pair."""
        if piece_id not in self._texts:
            return True
        expected = [
            self._texts[id_] for id_ in (previous_id, piece_id) if id_ in self._texts
        ]
        symbols = list("".join(expected))
        get_score = self._scores.get
        while len(symbols) > 1:
            merge_scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            best_score = max(merge_scores)
            if best_score == -math.inf:
                break
            merge_index = merge_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == expected

    def _path(self, last_piece: Sequence[int | None]) -> np.ndarray:
        ids = []
        position = len(last_piece) - 1
        lengths = self._lengths.tolist()
        while position:
            ids.append(last_piece[position])
            position -= lengths[ids[-1]]
        return np.array(ids[::-1], np.int32)
