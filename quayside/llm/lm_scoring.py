"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same order, smoothing and vocabulary are built from exact counts: one on
a target corpus, and one on the documents themselves. A document that the target model predicts
better than the background model is more similar to the target than the corpus as a whole.

Only the common words of the vocabulary are broadcast. Documents are tokenised in blocks. Each block
looks up its remaining words with a join, and the corpus-wide counts of its higher-order n-grams
through ``gram_counts``. No n-gram is pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from quayside.llm import gram_counts
from quayside.llm.arrays import (
    slice_batches,
    list_lengths,
    build_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from quayside.llm.gram_counts import (
    MESSAGE_SCHEMA,
    MODELS,
    BlockNgrams,
    lookup_ngram_counts,
    to_ngram_keys,
)
from quayside.llm.texts import count_items, extract_lowercase_words, sanitize_text
from quayside.operators.ordering import add_row_number
from quayside.operators.reshape import union_by_name
from quayside.session import get_shuffle_partitions
from quayside.sources.storage import materialize, write_scratch

# At most a million words can reach this relative frequency in a corpus, which bounds the broadcast
# size. Rarer or longer words are joined instead.
MIN_WORD_FREQUENCY = 1e-6
MAX_WORD_BYTES = 48

# Weight of the next lower-order prediction, as a pseudo-count.
PRIOR_WEIGHT = 50.0

# Maximum text size per block, unless the block is a single document.
BLOCK_BYTES = 4 * 1024 * 1024

# Token ids. The boundary token precedes the first word of a text and is predicted after its last.
# Id 0 is unused, so that n-grams of different lengths get different keys.
_UNKNOWN, _BORDER, _FIRST_WORD = 1, 2, 3

# Represents the boundary token in the word counts.
_BOUNDARY_TOKEN = ""


@dataclass(frozen=True)
class Vocabulary:
    """The common ``words`` shared by both models, with per-model ``counts`` indexed by token id.

    The ``n_rare`` rare words take the subsequent ids. ``totals`` holds each corpus's token count.
    """

    words: pa.Array
    counts: dict[str, np.ndarray]
    n_rare: int
    totals: dict[str, int]

    @property
    def first_rare(self) -> int:
        """The first token id after the common words."""
        return _FIRST_WORD + len(self.words)

    @property
    def base(self) -> int:
        """One more than the highest token id."""
        return self.first_rare + self.n_rare

    def codes(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the concatenated, boundary-terminated codes of all texts and their uncommon words.

        A code is the token id or, for an uncommon word, ``first_rare`` plus its dictionary index.
        """
        words = extract_lowercase_words(texts)
        common_ids = pc.add(pc.index_in(words.flatten(), self.words), _FIRST_WORD)
        uncommon = words.flatten().filter(common_ids.is_null()).dictionary_encode()
        codes = common_ids.fill_null(_UNKNOWN).to_numpy().astype(np.int32)
        codes[codes == _UNKNOWN] = self.first_rare + uncommon.indices.to_numpy()
        return (
            np.insert(codes, np.cumsum(list_lengths(words)), _BORDER),
            uncommon.dictionary,
        )


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = 2,
    min_count: int = 2,
    min_share: float = MIN_WORD_FREQUENCY,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``target_bits``, ``background_bits`` and ``score``.

    The bits are the mean loss per token under each model, and the score is target minus background:
    lower is more similar to the target. Tokens are a text's lower-cased words plus an end token.
    Words excluded by ``build_shared_vocabulary`` map to the unknown token in both models. Smoothing
    uses a Dirichlet prior (MacKay and Peto, 1995). The token being scored is left out of the
    background counts, since that model would otherwise predict every rare n-gram from itself.
    ``min_share`` only controls which words are broadcast, and has no effect on the result.

    A null or empty text has only the end token, and long texts are never truncated. Every row is
    counted and scored separately, even if its id is null or duplicated. An empty target gives a
    uniform target model. Empty input returns no rows.
    """
    if order < 1:
        raise ValueError(f"Expected an order of at least 1, found {order}")
    spark = docs.sparkSession
    vocabulary, rare_words = build_shared_vocabulary(
        docs, target, text_column, min_count, min_share
    )
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    num_ngrams = (order - 1) * sum(vocabulary.totals.values())
    num_shards = max(1, math.ceil(num_ngrams / gram_counts.GRAMS_PER_SHARD))
    # Packed counts compress so well that Spark would give these shuffles far too few partitions.
    num_partitions = int(
        np.clip(
            num_shards,
            get_shuffle_partitions(spark),
            32 * get_shuffle_partitions(spark),
        )
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                block = _TokenBlock(
                    batch.slice(row_index, 1), broadcast_vocab.value, order, num_shards
                )
                yield block.grams.messages(block_id)

    def score_block(block_row: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        block = _TokenBlock(block_row, broadcast_vocab.value, order, num_shards)
        bits = {
            f"{model}_bits": block.mean_bits(ngram_counts, model) for model in MODELS
        }
        return pa.table(
            {"id": block_row["ids"][0].values, "n_tokens": block.lengths, **bits}
        )

    blocks, target_blocks = (
        _build_token_blocks(df, broadcast_vocab, rare_words, num_partitions)
        for df in (
            docs.select(id_column, text_column),
            target.select(F.lit(0), text_column),
        )
    )
    # Emitting messages and scoring read the same block columns, so Spark can reuse the shuffle.
    messages = union_by_name([blocks, target_blocks.drop("block", "ids")]).mapInArrow(
        emit_messages, MESSAGE_SCHEMA
    )
    ngram_counts = lookup_ngram_counts(messages, num_partitions).repartition(
        num_partitions, "block"
    )
    grouped_blocks = blocks.groupBy("block")
    grouped_counts = ngram_counts.groupBy("block")
    schema = StructType.fromDDL(
        "n_tokens bigint, target_bits double, background_bits double"
    )
    scored = grouped_blocks.cogroup(grouped_counts).applyInArrow(
        score_block, schema.add("id", blocks.schema["ids"].dataType.elementType)
    )
    return scored.select(
        F.col("id").alias(id_column),
        "n_tokens",
        "target_bits",
        "background_bits",
        (F.col("target_bits") - F.col("background_bits")).alias("score"),
    )


def build_shared_vocabulary(
    docs: DataFrame,
    target: DataFrame,
    text_column: str,
    min_count: int,
    min_share: float,
) -> tuple[Vocabulary, DataFrame]:
    """Return the common and rare words that occur at least ``min_count`` times in either corpus.

    Common words make up at least ``min_share`` of the tokens in either corpus, are at most
    ``MAX_WORD_BYTES`` long, and are sorted alphabetically. The DataFrame holds each remaining
    ``word`` with its ``token`` id and counts.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"Expected a share above 0 and up to 1, found {min_share}")

    def extract_tokens(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                extract_lowercase_words(texts).flatten(),
                pa.repeat(_BOUNDARY_TOKEN, len(texts)),
            ]
        )

    corpus_counts = (
        count_items(corpus, text_column, "string", extract_tokens).toDF("word", model)
        for model, corpus in zip(MODELS, (target, docs), strict=True)
    )
    sum_exprs = [F.coalesce(F.sum(model), F.lit(0)).alias(model) for model in MODELS]
    counts = write_scratch(union_by_name(corpus_counts).groupBy("word").agg(*sum_exprs))
    is_boundary = F.col("word") == _BOUNDARY_TOKEN
    is_known = F.greatest(*MODELS) >= min_count
    totals, boundary_counts, unknown_counts = (
        df.agg(*sum_exprs).first()
        for df in (
            counts,
            counts.where(is_boundary),
            counts.where(~is_boundary & ~is_known),
        )
    )
    common_in_target, common_in_background = (
        F.col(model) >= max(1, min_count, min_share * totals[model]) for model in MODELS
    )
    is_common = (common_in_target | common_in_background) & (
        F.octet_length("word") <= MAX_WORD_BYTES
    )
    known_words = counts.where(~is_boundary & is_known)
    common_table = known_words.where(is_common).toArrow().sort_by("word")
    rare_words = known_words.where(~is_common)
    token_id = F.col("token") + (_FIRST_WORD + len(common_table) - 1)
    rare_with_ids = add_row_number(rare_words, ["word"], "token").withColumn(
        "token", token_id
    )
    token_counts = {
        model: np.concatenate(
            [
                [0, unknown_counts[model], boundary_counts[model]],
                common_table[model].to_numpy(),
            ]
        )
        for model in MODELS
    }
    common_words = common_table["word"].combine_chunks().cast(pa.string())
    return (
        Vocabulary(common_words, token_counts, rare_words.count(), totals.asDict()),
        rare_with_ids,
    )


class _TokenBlock:
    """The tokens of one ``_build_token_blocks`` row, and the n-grams (n >= 2) ending at each.

    An n-gram is encoded with one digit per token, using as many 64-bit integers as needed.
    """

    def __init__(
        self,
        row: pa.RecordBatch | pa.Table,
        vocabulary: Vocabulary,
        order: int,
        num_shards: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._codes = np.frombuffer(
            zstandard.decompress(row["codes"][0].as_py()), np.int32
        )
        self._rare = row["rare"][0].values
        self._tokens = self._look_up(np.arange(vocabulary.first_rare), "token")
        self.lengths = np.diff(np.flatnonzero(self._tokens == _BORDER), prepend=-1)
        self._places = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self.grams = BlockNgrams(self._longer_grams(order), num_shards)

    def mean_bits(self, ngram_counts: pa.Table, model: str) -> np.ndarray:
        """Return each text's mean loss under ``model``, in bits per token."""
        unigram_counts = self._vocabulary.counts[model]
        held_out = int(model == "background")
        higher_order_counts = self.grams.totals(ngram_counts, model).reshape(
            -1, len(self._tokens)
        )
        probs = 1 / (self._vocabulary.base - 1)
        context_counts = self._vocabulary.totals[model]
        for counts in (self._look_up(unigram_counts, model), *higher_order_counts):
            probs = (counts - held_out + PRIOR_WEIGHT * probs) / (
                context_counts - held_out + PRIOR_WEIGHT
            )
            # Each n-gram is the next token's context. First tokens use the number of texts.
            context_counts = np.where(
                self._places > 0, np.roll(counts, 1), unigram_counts[_BORDER]
            )
        return (
            np.bincount(lengths_to_parent_indices(self.lengths), -np.log2(probs))
            / self.lengths
        )

    def _look_up(self, common_values: np.ndarray, field: str) -> np.ndarray:
        """Map each code to its common-word value, its rare-word ``field``, or the unknown value."""
        lookup = np.full(
            max(len(common_values), self._codes.max() + 1), common_values[_UNKNOWN]
        )
        lookup[: len(common_values)] = common_values
        if self._rare is not None:
            rare_indices = self._rare.field("place").to_numpy()
            lookup[len(common_values) + rare_indices] = self._rare.field(
                field
            ).to_numpy()
        return lookup[self._codes]

    def _longer_grams(self, order: int) -> np.ndarray:
        base = self._vocabulary.base
        digits_per_int = max(
            count for count in range(1, order + 1) if base**count < 2**63
        )
        key_width = math.ceil(order / digits_per_int)
        ngrams = np.zeros((order, len(self._tokens), key_width), np.int64)
        for lag in range(order):
            int_index, digit_index = divmod(lag, digits_per_int)
            ngrams[lag:, :, int_index] += self._before(lag) * base**digit_index
        return to_ngram_keys(ngrams[1:].ravel(), key_width)

    def _before(self, lag: int) -> np.ndarray:
        return np.where(self._places >= lag, np.roll(self._tokens, lag), _BORDER)


def _build_token_blocks(
    ids_and_texts: DataFrame,
    vocabulary: Broadcast,
    rare_words: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Return one row per ``block`` of texts, with their ``ids`` and compressed ``codes``.

    ``rare`` holds the token id and counts of each uncommon word in the vocabulary, or is null if
    there are none. Words are deduplicated within each block before the join.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BLOCK_BYTES):
            codes, uncommon = vocabulary.value.codes(batch["text"].cast(pa.string()))
            ids, words = (
                build_list_array(items, np.array([len(items)]))
                for items in (batch["id"], uncommon)
            )
            compressed = [zstandard.compress(codes.tobytes(), 1)]
            yield pa.record_batch({"ids": ids, "codes": compressed, "words": words})

    sanitized = ids_and_texts.toDF("id", "text").withColumn(
        "text", sanitize_text(F.col("text"))
    )
    schema = (
        StructType()
        .add("ids", ArrayType(sanitized.schema["id"].dataType))
        .add("codes", "binary")
    )
    tokenized = sanitized.mapInArrow(
        tokenize, schema.add("words", ArrayType(StringType()))
    )
    blocks = materialize(tokenized.withColumn("block", F.monotonically_increasing_id()))
    # Force sort-merge joins: both sides grow with the corpus, far beyond Spark's size estimates.
    rare_by_block = (
        blocks.select("block", F.posexplode("words").alias("place", "word"))
        .join(rare_words.hint("merge"), "word")
        .select("block", F.struct("place", "token", *MODELS).alias("rare"))
        .repartition(num_partitions, "block")
        .groupBy("block")
        .agg(F.collect_list("rare").alias("rare"))
    )
    repartitioned = blocks.drop("words").repartition(num_partitions, "block")
    return repartitioned.join(rare_by_block.hint("merge"), "block", "left")
