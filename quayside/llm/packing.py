"""Packing tokenised documents into fixed-size training sequences.

Spark tokenises the documents and builds a length histogram, which ``packing_plan`` turns into
patterns. Spark then ranks the pieces of each length and assigns the n-th piece to the n-th position
that the patterns reserve for that length. Positions are computed directly from the rank.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.packing_plan import PackingPattern, plan_patterns
from quayside.llm.tokenization import ID_TYPE, tokenize_into_windows
from quayside.session import create_local_dataframe, get_shuffle_partitions
from quayside.sources.storage import write_scratch

CONTEXT_LENGTH = 2048

# Pieces are ranked in at least this many salt buckets of roughly equal size.
_MIN_SALT_BUCKETS = 4096


class _Slot(NamedTuple):
    """The positions that one pattern reserves for a rank range of pieces of one length.

    Positions are token offsets into the concatenation of all sequences. Each repeat of the pattern
    holds ``per_repeat`` of these pieces, and starts ``stride`` tokens after the previous one.
    """

    slot_length: int
    first_rank: int
    last_rank: int
    per_repeat: int
    first_position: int
    stride: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = CONTEXT_LENGTH,
    depth: int = 3,
    max_padding: float = 0.02,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, using each token exactly once.

    Returns a row per piece: the id, ``doc_tokens``, the piece's ``start`` in the document, its
    ``length``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian 32-bit integers. Sequences are numbered and filled contiguously from 0.

    A long document is split into full windows and a remainder. Least squares combines up to
    ``depth`` pieces per sequence. Patterns whose padding fraction would exceed ``max_padding`` are
    concatenated and re-split, so only the last sequence can exceed that limit. With a
    ``max_padding`` of 1, nothing that fits in a window is ever split.

    Each document ends in ``eos_id``, the only token of a null or empty text. Rows with null or
    duplicate ids are packed like any other, and empty input returns no rows. Pieces of equal length
    are ordered by hash, so the result does not depend on input order.
    """
    pieces = write_scratch(
        _split_into_pieces(docs, tokenizer_file, eos_id, id_column, text_column, window)
    )
    # Safe to collect: one row per length.
    histogram = dict(pieces.groupBy("length").count().collect())
    patterns = plan_patterns(histogram, window, depth)
    schema = ", ".join(f"{name} bigint" for name in _Slot._fields)
    # Only a few rows per length, since nearly every pattern exhausts a length.
    slots = create_local_dataframe(
        docs.sparkSession, _allocate_slots(patterns, window, max_padding), schema
    )

    length = F.col("length")
    rank = F.col("rank")
    position = F.col("position")
    in_slot = (length == F.col("slot_length")) & rank.between(
        slots.first_rank, slots.last_rank
    )
    slot_position = F.expr(
        "first_position + (rank - first_rank) DIV per_repeat * stride"
        " + (rank - first_rank) % per_repeat * length"
    )
    positioned = (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(slots), in_slot)
        .withColumn("position", slot_position)
    )
    sequence_ids = F.expr(
        f"sequence(position DIV {window}, (position + length - 1) DIV {window})"
    )
    sequence_start = F.col("sequence_id") * window
    overlap_start = F.greatest(position, sequence_start)
    overlap_length = F.least(position + length, sequence_start + window) - overlap_start
    byte_offset, byte_length = (
        (num_tokens * ID_TYPE.itemsize).cast("int")
        for num_tokens in (overlap_start - position, overlap_length)
    )
    return positioned.withColumn("sequence_id", F.explode(sequence_ids)).select(
        F.col("id").alias(id_column),
        "doc_tokens",
        (F.col("start") + overlap_start - position).alias("start"),
        overlap_length.alias("length"),
        "sequence_id",
        (overlap_start - sequence_start).alias("offset"),
        F.substring("ids", byte_offset + 1, byte_length).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into each sequence's ``input_ids``.

    ``piece_lengths`` gives the boundaries for attention masks. A sequence is padded to ``window``,
    unless its length is a power of two, which is already efficient on accelerators.
    """

    def concat_and_pad(parts: Sequence[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(parts), ID_TYPE).astype(np.int32)
        pad_length = 0 if len(ids).bit_count() == 1 else window - len(ids)
        return np.pad(ids, (0, pad_length), constant_values=pad_id)

    @F.arrow_udf("array<int>")
    def build_input_ids(sequences: pa.Array) -> pa.Array:
        return pa.array(
            [concat_and_pad(parts.as_py()) for parts in sequences], pa.list_(pa.int32())
        )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", build_input_ids("pieces.ids"), "pieces.length")
        .toDF("sequence_id", "input_ids", "piece_lengths")
    )


def _split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    id_column: str,
    text_column: str,
    window: int,
) -> DataFrame:
    windows = tokenize_into_windows(
        docs.sparkSession, docs[text_column], tokenizer_file, eos_id, window
    )
    length, last_length = (
        (F.octet_length(ids) / ID_TYPE.itemsize).cast("bigint")
        for ids in ("ids", F.element_at("windows", -1))
    )
    doc_tokens = (F.size("windows").cast("bigint") - 1) * window + last_length
    return (
        docs.select(docs[id_column].alias("id"), windows.alias("windows"))
        .withColumn("doc_tokens", doc_tokens)
        # Plain posexplode would add a filter on the windows, running the tokeniser twice.
        .select(
            "id", "doc_tokens", F.posexplode_outer("windows").alias("number", "ids")
        )
        .select(
            "id",
            "doc_tokens",
            (F.col("number").cast("bigint") * window).alias("start"),
            length.alias("length"),
            F.xxhash64("id", "number", "ids").alias("lot"),
            "ids",
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length.

    Frequent lengths are salted into many buckets, each ranked separately and then offset by the
    total size of the preceding buckets. Both broadcast tables have at most one row per bucket.
    """
    spark = pieces.sparkSession
    total = sum(histogram.values())
    num_buckets = max(_MIN_SALT_BUCKETS, 4 * get_shuffle_partitions(spark))
    buckets_per_length = [
        (length, math.ceil(num_buckets * count / total))
        for length, count in histogram.items()
    ]
    buckets_df = create_local_dataframe(
        spark, buckets_per_length, "length bigint, lanes bigint"
    )
    salted = pieces.join(F.broadcast(buckets_df), "length").withColumn(
        "lane", F.pmod("lot", "lanes")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("shift"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy("lot", "id", "start")
    return salted.join(F.broadcast(offsets), ["length", "lane"]).withColumn(
        "rank", F.col("shift") + F.row_number().over(bucket_window) - 1
    )


def _allocate_slots(
    patterns: Sequence[PackingPattern], window: int, max_padding: float
) -> Iterator[_Slot]:
    def exceeds_max_padding(pattern: PackingPattern) -> bool:
        return window - sum(pattern.lengths) > max_padding * window

    next_rank, start = Counter(), 0
    for pattern in sorted(patterns, key=exceeds_max_padding):
        stride = sum(pattern.lengths) if exceeds_max_padding(pattern) else window
        position = start
        for length, per_repeat in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_repeat * pattern.repeats
            yield _Slot(
                length, first_rank, next_rank[length] - 1, per_repeat, position, stride
            )
            position += length * per_repeat
        start += stride * pattern.repeats
