"""Encoding text into SentencePiece ids and decoding it again, without a shuffle.

The ``sentencepiece`` library is only used to read the model file. Each worker concatenates the
uncached words of a batch and segments them with ``piece_lattice``.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm.arrays import array_from_buffers, merge_lists, get_string_buffers
from quayside.llm.piece_lattice import BPE, UNIGRAM, Segmenter
from quayside.llm.texts import WordCache, map_text, cache_per_worker

# How SentencePiece represents a space inside a piece, and the unknown piece in decoded text.
SPACE_SYMBOL = "▁"
UNKNOWN_SURFACE = " ⁇ "

_NORMALISATION_PROBE = "  A\tﬁ  é "


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary with byte fallback whose only normalisation is adding a leading space.

    ``pieces`` maps each normal piece to its id and score, and ``surfaces`` holds the bytes that
    each id decodes to. ``algorithm`` is ``bpe`` or ``unigram``.
    """

    pieces: Mapping[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    algorithm: str

    @classmethod
    def load(cls, model_file: str) -> SentencePieceModel:
        """Load a model file, raising ``ValueError`` if this codec cannot reproduce its encoding."""
        processor = SentencePieceProcessor(model_file=model_file)
        byte_ids = tuple(
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        )
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        normalized = processor.normalize(_NORMALISATION_PROBE).replace(
            SPACE_SYMBOL, " "
        )
        if normalized != " " + _NORMALISATION_PROBE:
            raise ValueError(
                f"{model_file} normalises text in another way than by a leading space"
            )

        pieces, surfaces = {}, []
        for piece_id in range(processor.get_piece_size()):
            if processor.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif processor.is_unknown(piece_id):
                surfaces.append(UNKNOWN_SURFACE.encode())
            elif processor.is_control(piece_id):
                surfaces.append(b"")
            else:
                text = processor.id_to_piece(piece_id).replace(SPACE_SYMBOL, " ")
                pieces[text] = (piece_id, processor.get_score(piece_id))
                surfaces.append(text.encode())
        if any(" " in text.lstrip(" ") for text in pieces):
            raise ValueError(f"{model_file} has pieces that span several words")
        return cls(pieces, byte_ids, tuple(surfaces), _detect_algorithm(processor))

    def encode(self, spark: SparkSession, text: Column) -> Column:
        """Encode text into piece ids without truncation. A null or empty text produces no ids.

        The ids depend only on the text. BPE breaks ties by applying the leftmost merge first.
        Unigram breaks ties by choosing the path with the longer last piece.
        """
        encoder = cache_per_worker(
            spark, _build_encoder, self.pieces, self.byte_ids, self.algorithm
        )
        normalized = F.concat(
            F.lit(" "), F.replace(text, F.lit(SPACE_SYMBOL), F.lit(" "))
        )
        return map_text(F.when(text != "", normalized), "array<int>", encoder)

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids into text, returning null for a null array.

        Encoded text round-trips, except that a literal space symbol becomes a space. Control
        pieces, null ids and out-of-range ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
        """
        # Pass the lookup table to the JVM as JSON in one call, where Catalyst constant-folds it.
        surfaces_json = json.dumps(
            [base64.b64encode(surface).decode() for surface in self.surfaces]
        )
        surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast(
            "array<string>"
        )
        joined = F.array_join(
            F.transform(ids, lambda piece_id: F.get(surfaces, piece_id)), ""
        )
        return F.regexp_replace(F.make_valid_utf8(joined), r"\A ", "").alias("decoded")


def _detect_algorithm(processor: SentencePieceProcessor) -> str:
    """Infer the model type, which the library does not expose: only unigram supports n-best."""
    try:
        return UNIGRAM if processor.nbest_encode_as_ids("a", 2) else BPE
    except RuntimeError:
        return BPE


def _build_encoder(
    pieces: Mapping[str, tuple[int, float]], byte_ids: tuple[int, ...], algorithm: str
) -> Callable[[pa.Array], pa.Array]:
    encode_words = WordCache(Segmenter(pieces, byte_ids, algorithm).encode)

    def encode(texts: pa.Array) -> pa.Array:
        words, words_per_text = _split_with_leading_spaces(texts)
        return merge_lists(encode_words(words), words_per_text)

    return encode


def _split_with_leading_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, returning the words and the word count per text."""
    data, offsets = get_string_buffers(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return array_from_buffers(data, word_offsets, pa.string()), np.diff(
        np.searchsorted(word_offsets, offsets)
    )
