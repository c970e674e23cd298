"""License scanning as an exact set-similarity join of text blocks with notice templates.

*Containment* is the fraction of a template's distinct words that occur in a block. The join
follows PPJoin (Xiao et al., 2008). The first pass over the corpus sorts words by ascending
frequency. The second ships the templates to the executors, so no text is shuffled, and applies
three lossless filters before computing any overlap:

- prefix: a block must contain one of the template's rarest words to reach the required overlap;
- length: a block must have at least as many words as the required overlap;
- position: after the first shared word, both sides must have enough words remaining.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayside.llm.arrays import (
    array_from_buffers,
    list_lengths,
    lengths_to_offsets,
    get_string_buffers,
)
from quayside.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from quayside.llm.texts import count_items, map_text, split_on_whitespace

MIN_CONTAINMENT = 0.9

# Blocks end at a sentence-ending line or a blank line, so line-wrapped sentences are not split.
_BLOCK_END_PATTERN = r"""[.!?]["')]*[ \t\r]*\n|\n[ \t\r]*\n"""

# Lookup table that lowercases word bytes and maps every other byte to a space.
_BYTE_NORMALISATION_TABLE = np.frombuffer(
    bytes(n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)).lower(),
    np.uint8,
)

_MENTION_SCHEMA = "struct<label: string, first_word: bigint>"
_NOTICE_SCHEMA = (
    "struct<label: string, template: int, first_word: bigint, block_words: bigint, "
    "containment: double, is_best: boolean>"
)


@dataclass(frozen=True)
class _TokenizedTexts:
    """Token ids and positions of the in-vocabulary words in a batch of texts.

    ``places``, ``block_starts`` and ``text_starts`` are word offsets into the whole batch, counting
    out-of-vocabulary words too.
    """

    tokens: np.ndarray
    places: np.ndarray
    block_starts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, vocabulary: pa.Array) -> _TokenizedTexts:
        blocks = pc.split_pattern_regex(texts, _BLOCK_END_PATTERN)
        words = split_words(blocks.flatten())
        token_ids = pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
        positions = np.flatnonzero(token_ids >= 0)
        block_starts = lengths_to_offsets(list_lengths(words))
        text_starts = block_starts[lengths_to_offsets(list_lengths(blocks))]
        return cls(token_ids[positions], positions, block_starts, text_starts)

    def block_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (block, token) pairs in ascending order, as two parallel arrays."""
        blocks = np.searchsorted(self.block_starts, self.places, "right") - 1
        pairs = np.sort(blocks << 32 | self.tokens)
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)

    def phrase_starts(self, phrase: Sequence[int]) -> Iterator[int]:
        """Yield the start position of each exact match of ``phrase`` within a single text."""
        candidates = np.flatnonzero(self.tokens == phrase[0])
        candidates = candidates[candidates + len(phrase) <= len(self.tokens)]
        for offset, token in enumerate(phrase):
            is_consecutive = (
                self.places[candidates + offset] == self.places[candidates] + offset
            )
            candidates = candidates[
                is_consecutive & (self.tokens[candidates + offset] == token)
            ]
        for position in self.places[candidates].tolist():
            if self.locate(position)[0] == self.locate(position + len(phrase) - 1)[0]:
                yield position

    def locate(self, position: int) -> tuple[int, int]:
        """Convert a batch-wide word position to a text index and a word offset within that text."""
        text_idx = np.searchsorted(self.text_starts, position, "right") - 1
        return text_idx, position - self.text_starts[text_idx]


class TemplateIndex:
    """Inverted prefix index over template token sets, with token ids in ascending frequency order."""

    def __init__(self, templates: Sequence[set[int]], min_containment: float) -> None:
        if not 0 < min_containment <= 1:
            raise ValueError(
                f"Expected a containment above 0 and up to 1, found {min_containment}"
            )
        self.templates = templates
        threshold = Fraction(str(min_containment))
        self._needed = [math.ceil(threshold * len(tokens)) for tokens in templates]
        self.prefixes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, tokens in enumerate(templates):
            max_missing = len(tokens) - self._needed[template_id]
            for position, token in enumerate(sorted(tokens)[: max_missing + 1]):
                self.prefixes[token].append((template_id, position))

    def matches(self, block: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield ``(template_id, overlap)`` for each match. ``block`` must be sorted ascending."""
        seen = set()
        for block_position, token in enumerate(block):
            for template_id, position in self.prefixes.get(token, ()):
                tokens = self.templates[template_id]
                min_overlap = self._needed[template_id]
                if template_id in seen or len(block) < min_overlap:
                    continue
                seen.add(template_id)
                if (
                    min(len(block) - block_position, len(tokens) - position)
                    < min_overlap
                ):
                    continue
                if (overlap := len(tokens.intersection(block))) >= min_overlap:
                    yield template_id, overlap


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    data, offsets = get_string_buffers(texts)
    return split_on_whitespace(
        array_from_buffers(_BYTE_NORMALISATION_TABLE[data], offsets, pa.string())
    )


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan each document's full text and return its id, ``n_words``, ``mentions`` and ``notices``.

    A mention is a word-for-word match of one of ``phrases``. A notice is a block that matches a
    template with at least ``min_containment``. ``is_best`` flags the template with the highest
    containment per block and family, breaking ties by overlap; any remaining ties are all flagged.
    Both lists are in document order, and word positions are zero-based.

    Null or empty text produces zero words and empty lists. Ids are passed through and may be null
    or duplicated. Empty input returns no rows.
    """
    search_texts = pa.array(
        [*(template.text for template in templates), *phrases], pa.string()
    )
    search_words = split_words(search_texts)
    vocabulary = _sort_by_block_frequency(
        docs, text_column, search_words.flatten().unique()
    )
    word_to_id = {
        word: token_id for token_id, word in enumerate(vocabulary.to_pylist())
    }
    encoded = [
        [word_to_id[word] for word in words] for words in search_words.to_pylist()
    ]
    index = TemplateIndex(
        [set(tokens) for tokens in encoded[: len(templates)]], min_containment
    )
    labelled_phrases = list(
        zip(phrases.values(), encoded[len(templates) :], strict=True)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        tokenized = _TokenizedTexts.find(texts, vocabulary)
        results = [
            {"n_words": count, "mentions": [], "notices": []}
            for count in np.diff(tokenized.text_starts).tolist()
        ]
        mentions = (
            (position, label)
            for label, tokens in labelled_phrases
            for position in tokenized.phrase_starts(tokens)
        )
        for position, label in sorted(mentions):
            text_idx, first_word = tokenized.locate(position)
            results[text_idx]["mentions"].append((label, first_word))
        for text_idx, notice in _match_notices(tokenized, index, templates):
            results[text_idx]["notices"].append(notice)
        return pa.array(results, arrow_type)

    schema = f"struct<n_words: bigint, mentions: array<{_MENTION_SCHEMA}>, notices: array<{_NOTICE_SCHEMA}>>"
    arrow_type = to_arrow_type(StructType.fromDDL(schema))
    scan_result = map_text(docs[text_column], schema, lambda: scan_batch)
    scanned = docs.select(docs[id_column].alias("id"), scan_result.alias("found"))
    return scanned.select(F.col("id").alias(id_column), "found.*")


def license_labels(mentions: Column, notices: Column) -> Column:
    """Return the sorted, distinct labels of all mentions and best-matching notices."""
    best_notices = F.filter(notices, lambda notice: notice["is_best"])
    return F.sort_array(F.array_union(mentions["label"], best_notices["label"]))


def _sort_by_block_frequency(
    docs: DataFrame, text_column: str, words: pa.Array
) -> pa.Array:
    """Sort ``words`` by the number of corpus blocks that contain them, rarest first.

    Words outside the templates never contribute to an overlap, so they do not need to be ranked.
    """

    def extract_block_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_TokenizedTexts.find(texts, words).block_sets()[1])

    counts = dict(
        count_items(docs, text_column, "bigint", extract_block_tokens).collect()
    )
    return words.take(
        np.argsort([counts.get(i, 0) for i in range(len(words))], kind="stable")
    )


def _match_notices(
    tokenized: _TokenizedTexts,
    index: TemplateIndex,
    templates: Sequence[LicenseTemplate],
) -> Iterator[tuple[int, tuple]]:
    blocks, tokens = tokenized.block_sets()
    for block in np.unique(blocks[np.isin(tokens, list(index.prefixes))]):
        token_start, token_end = np.searchsorted(blocks, [block, block + 1])
        scores = {
            template_id: (overlap / len(index.templates[template_id]), overlap)
            for template_id, overlap in sorted(
                index.matches(tokens[token_start:token_end].tolist())
            )
        }
        for template_id, score in scores.items():
            label, family, _ = templates[template_id]
            best_score = max(
                scores[other_id]
                for other_id in scores
                if templates[other_id].family == family
            )
            block_start, block_end = tokenized.block_starts[block : block + 2]
            text_idx, first_word = tokenized.locate(block_start)
            yield text_idx, (
                label,
                template_id,
                first_word,
                block_end - block_start,
                score[0],
                score == best_score,
            )
