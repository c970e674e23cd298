"""Toxicity scoring based on compression distance to two Zstandard dictionaries.

Text is split into single-word windows. Each window is compressed with one dictionary trained on
toxic text and another trained on non-toxic text. A window's *margin* measures how much better the
toxic dictionary compresses it. A text's raw score, or *evidence*, is the mean of its top two
margins, so a toxic passage has the same weight regardless of document length. Texts are classified
by applying a calibrated threshold to this score.

Windows are short because insults are short: in a longer window, the few bytes they save would be
masked by random matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import slice_batches, list_lengths, lengths_to_parent_indices
from quayside.llm.texts import (
    WordCache,
    map_text,
    extract_lowercase_words,
    sanitize_text,
)
from quayside.operators.joins import fits_broadcast
from quayside.sources.storage import materialize, write_scratch

# Maximum number of labelled documents per class used to train the dictionaries.
MAX_EXAMPLES = 10_000

# Number of top window margins averaged into a text's evidence score.
TOP_WINDOWS = 2

# Maximum number of training windows per dictionary, and maximum window length in bytes.
_DICTIONARY_WINDOWS = 2000
_MAX_TRAINING_WINDOW_LENGTH = 48
_DICTIONARY_BYTES = 128 * 1024

# A toxic window's count in non-toxic text must be below this fraction of the count expected by
# chance. The false discovery rate caps the expected share of false positives among those selected.
_MAX_NON_TOXIC_RATIO = 0.4
_FALSE_DISCOVERY_RATE = 0.2
_STEM_LENGTH = 5

# The dictionary trainer selects content by frequency, so every window is repeated in its input.
_TRAINING_REPEATS = 8

# With these delimiters, a window in the dictionary compresses to one match; others need several.
# The suffix is long because Zstandard does not start a match in the last bytes of its input.
_WINDOW_TEMPLATE = b"<<<%b>>>>>>>>>>>>"

# Cost in bytes of one extra match. A difference of this size gives a margin of at most 0.5.
_NOISE_BYTES = 3

# Evidence is rounded to this many decimals, limiting the calibration histogram to 2,002 bins.
_EVIDENCE_DIGITS = 3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionDictionaries:
    """The two trained dictionaries and the baseline compressed length of a fully matched window."""

    toxic: bytes = b""
    ordinary: bytes = b""
    shortest: int = 0

    @classmethod
    def train(
        cls, toxic_windows: Sequence[bytes], non_toxic_windows: Sequence[bytes]
    ) -> CompressionDictionaries:
        """Train one dictionary per class. If either class is empty, every margin is 0."""
        if not toxic_windows or not non_toxic_windows:
            return cls()
        toxic_dictionary = _train_dictionary(toxic_windows)
        toxic_lengths = _compressed_lengths(
            _build_compressor(toxic_dictionary), toxic_windows
        )
        return cls(
            toxic_dictionary,
            _train_dictionary(non_toxic_windows),
            int(np.median(toxic_lengths)),
        )

    def evidence(self, text: Column) -> Column:
        """Return the mean of the ``TOP_WINDOWS`` highest margins in the full text, in [0, 1)."""
        return map_text(text, "double", self._start_task) if self.toxic else F.lit(0.0)

    def _start_task(self) -> Callable[[pa.Array], pa.Array]:
        compressors = _build_compressor(self.toxic), _build_compressor(self.ordinary)

        def compute_margins(windows: pa.Array) -> pa.Array:
            encoded = windows.cast(pa.binary()).to_numpy(zero_copy_only=False)
            toxic_cost, non_toxic_cost = (
                np.maximum(_compressed_lengths(compressor, encoded) - self.shortest, 0)
                for compressor in compressors
            )
            return pa.array(
                (non_toxic_cost - toxic_cost)
                / (non_toxic_cost + toxic_cost + _NOISE_BYTES)
            )

        margin_cache = WordCache(compute_margins)

        def compute_evidence(texts: pa.Array) -> pa.Array:
            windows = extract_lowercase_words(texts)
            margins = margin_cache(windows.flatten()).to_numpy()
            return pa.array(_mean_top_margins(margins, list_lengths(windows)))

        return compute_evidence


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and a linear model mapping their evidence to toxicity log-odds."""

    dictionaries: CompressionDictionaries
    intercept: float
    slope: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, which is 0.5 at the calibrated threshold.

        The score uses the full text and is independent of other rows. Null text and text without
        words have zero evidence, as does text in which no window favours the toxic dictionary.
        """
        return 1 / (
            1 + F.exp(-(self.intercept + self.slope * self.dictionaries.evidence(text)))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train the dictionaries and calibrate the threshold on documents with 0/1 ``labels``.

    The dictionaries are trained on up to ``max_examples`` documents per class, sampled by id hash.
    Calibration uses all labelled documents. Rows with a null id or an invalid label are ignored,
    duplicate rows count once, and an id with conflicting labels is treated as toxic. If the classes
    are indistinguishable, every text scores the smoothed fraction of toxic labels. With no labels
    that fraction is one third, so nothing is filtered out.
    """
    label = F.col("toxic").try_cast("int")
    valid_labels = (
        labels.select(id_column, label_column)
        .toDF("id", "toxic")
        .where(label.isin(0, 1))
    )
    doc_labels = materialize(
        valid_labels.dropna().groupBy("id").agg(F.max(label).alias("toxic"))
    )
    texts = docs.select(
        docs[id_column].alias("id"), sanitize_text(docs[text_column]).alias("text")
    )
    examples = write_scratch(
        texts.join(
            F.broadcast(_sample_training_examples(doc_labels, max_examples)), "id"
        ).distinct()
    )
    dictionaries = CompressionDictionaries.train(*_select_training_windows(examples))

    # If the labels are too large to broadcast, scoring every text is cheaper than shuffling it.
    if fits_broadcast(doc_labels):
        texts = texts.join(F.broadcast(doc_labels), "id", "left_semi")
    evidence = F.round(dictionaries.evidence(F.col("text")), _EVIDENCE_DIGITS).alias(
        "evidence"
    )
    scored_docs = texts.select("id", evidence).distinct().join(doc_labels, "id")
    histogram = scored_docs.groupBy("evidence", "toxic").count().collect()
    return ToxicityModel(dictionaries, *_fit_platt_scaling(histogram))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row independently and return those below ``threshold`` unchanged."""
    return docs.where(model.score(docs[text_column]) < threshold)


def _sample_training_examples(doc_labels: DataFrame, max_examples: int) -> DataFrame:
    non_toxic_sample, toxic_sample = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    return non_toxic_sample.union(toxic_sample)


def _select_training_windows(examples: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Select the most discriminative toxic windows and the most frequent non-toxic windows.

    Labels are document-level, and most words in a toxic document are non-toxic. A window is treated
    as toxic if it occurs almost exclusively in toxic examples and the association is statistically
    significant. A rare word can reach significance through the pooled counts of its stem.
    """
    counts = write_scratch(_count_contexts(examples))
    toxic = F.col("toxic")
    non_toxic = F.col("ordinary")
    totals = counts.agg(F.count("*"), F.sum(toxic), F.sum(non_toxic))
    num_windows, total_toxic, total_non_toxic = totals.first()
    if not total_toxic or not total_non_toxic:
        return [], []
    toxic_rate = total_toxic / (total_toxic + total_non_toxic)

    def is_toxic_candidate(toxic: Column, non_toxic: Column) -> Column:
        return non_toxic < _MAX_NON_TOXIC_RATIO * (1 - toxic_rate) * (toxic + non_toxic)

    def log_likelihood_ratio(toxic: Column, non_toxic: Column) -> Column:
        toxic_term, non_toxic_term = (
            F.coalesce(
                count * F.log(count / (toxic + non_toxic) / expected_rate), F.lit(0.0)
            )
            for count, expected_rate in (
                (toxic, toxic_rate),
                (non_toxic, 1 - toxic_rate),
            )
        )
        return F.when(is_toxic_candidate(toxic, non_toxic), toxic_term + non_toxic_term)

    def collect_top_windows(df: DataFrame, weight: Column) -> list[tuple[bytes, float]]:
        weighted = df.select(F.col("window").cast("binary"), weight.alias("weight"))
        return (
            weighted.orderBy(F.desc("weight"), "window")
            .limit(_DICTIONARY_WINDOWS)
            .collect()
        )

    by_stem = Window.partitionBy(F.substring("window", 1, _STEM_LENGTH))
    stem_llr = log_likelihood_ratio(
        F.sum(toxic).over(by_stem), F.sum(non_toxic).over(by_stem)
    )
    scored = counts.withColumn(
        "surprise", F.greatest(log_likelihood_ratio(toxic, non_toxic), stem_llr)
    )
    candidates = collect_top_windows(
        scored.where(is_toxic_candidate(toxic, non_toxic)), F.col("surprise")
    )
    # Apply the Benjamini-Hochberg threshold, using exp(-llr) as an upper bound on the p-value.
    toxic_windows = [
        bytes(window)
        for rank, (window, llr) in enumerate(candidates, start=1)
        if num_windows * math.exp(-llr) <= rank * _FALSE_DISCOVERY_RATE
    ]
    top_non_toxic = collect_top_windows(
        counts.where(~is_toxic_candidate(toxic, non_toxic)), non_toxic
    )
    return toxic_windows, [bytes(window) for window, _ in top_non_toxic]


def _count_contexts(examples: DataFrame) -> DataFrame:
    """Count distinct contexts per ``window`` in ``toxic`` and non-toxic (``ordinary``) text.

    A context is the pair of neighbouring words. Counting contexts instead of occurrences prevents
    a heavily duplicated document from dominating the counts.
    """

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20):
            # "0" is a sentinel token marking the start and end of each text.
            words = extract_lowercase_words(
                pc.binary_join_element_wise("0", batch["text"], "0", " ")
            )
            doc_indices = lengths_to_parent_indices(list_lengths(words))
            trigram_starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
            columns = [
                words.values.take(trigram_starts + offset) for offset in range(3)
            ]
            labels = batch["toxic"].take(doc_indices[trigram_starts])
            yield pa.record_batch(
                [*columns, labels], names=["before", "window", "after", "toxic"]
            )

    return (
        examples.mapInArrow(
            extract_trigrams, "before string, window string, after string, toxic int"
        )
        .where(F.octet_length("window") <= _MAX_TRAINING_WINDOW_LENGTH)
        .select("window", "toxic", F.hash("before", "after"))
        .distinct()
        .groupBy("window")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    )


def _train_dictionary(windows: Sequence[bytes]) -> bytes:
    samples = [_WINDOW_TEMPLATE % window for window in windows] * _TRAINING_REPEATS
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=1024, d=8, level=6, split_point=1.0
    )
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with enough search depth to find the longest dictionary match."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=32,
        dict_size=_DICTIONARY_BYTES // 2,
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=7,
        min_match=4,
        write_content_size=False,
        write_dict_id=False,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        compression_params=parameters, dict_data=compression_dict
    )


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, windows: Sequence[bytes]
) -> np.ndarray:
    compress = compressor.compress
    return np.array(
        [len(compress(_WINDOW_TEMPLATE % window)) for window in windows], np.int64
    )


def _mean_top_margins(margins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Average each document's ``TOP_WINDOWS`` highest margins, clipping negative values to 0."""
    is_positive = margins > 0
    margins = margins[is_positive]
    doc_indices = lengths_to_parent_indices(lengths)[is_positive]
    margins = margins[np.lexsort((-margins, doc_indices))]
    is_top = (
        np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
        < TOP_WINDOWS
    )
    return np.bincount(doc_indices[is_top], margins[is_top], len(lengths)) / TOP_WINDOWS


def _fit_platt_scaling(
    histogram: Sequence[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit Platt scaling to ``(evidence, label, count)`` rows and return the intercept and slope.

    One extra non-toxic example with zero evidence represents the empty text. Label smoothing keeps
    the slope finite when the classes are perfectly separable.
    """
    evidence, labels, counts = np.array([*histogram, (0, 0, 1)], float).T
    features = np.column_stack([np.ones(len(evidence)), evidence])
    num_toxic = counts @ labels
    num_non_toxic = counts @ (1 - labels)
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        coefficients += np.linalg.lstsq(
            hessian, features.T @ (counts * (targets - probs))
        )[0]
    return float(coefficients[0]), float(coefficients[1])
