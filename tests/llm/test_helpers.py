import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from quayside.llm import components
from quayside.llm.arrays import slice_batches, get_string_buffers
from quayside.llm.removal import filter_by_keep_flags
from quayside.llm.texts import (
    WordCache,
    map_text,
    extract_lowercase_words,
    split_on_whitespace,
)
from quayside.operators import joins
from quayside.session import create_local_dataframe
from tests.llm.corpus import make_dataframe, min_component_ids
from tests.support import collect_sorted_rows


def test_slice_batches_preserves_rows_in_order_and_limits_size():
    texts = pa.array(["short"] * 50 + ["long" * 100] + [""] * 9)
    slices = list(slice_batches([texts, texts[:0]], 100))
    assert pa.concat_arrays(slices) == texts
    assert all(batch.nbytes <= 100 or len(batch) == 1 for batch in slices)
    assert (
        b"".join(get_string_buffers(batch)[0].tobytes() for batch in slices).count(
            b"long"
        )
        == 100
    )


def test_splitting_produces_no_empty_words():
    texts = pa.array(["skipped", "", "  ", " A\x0bb c, ", "“É”—3"])[1:]
    assert split_on_whitespace(texts).to_pylist() == [[], [], ["A", "b c,"], ["“É”—3"]]
    assert extract_lowercase_words(texts).to_pylist() == [
        [],
        [],
        ["a", "b", "c"],
        ["é", "3"],
    ]


@pytest.mark.parametrize("max_bytes", [30, 10**6])
def test_word_cache_is_correct_with_and_without_eviction(max_bytes):
    rng, cache_misses = random.Random(2), []

    def upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(upper, max_bytes)
    for _ in range(20):
        words = pa.array(
            [f"w{rng.randrange(40)}" for _ in range(rng.randrange(30))], pa.string()
        )
        assert cache(words) == pc.utf8_upper(words)
    assert (len(cache_misses) == len(set(cache_misses))) == (max_bytes > 30)


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr("quayside.llm.texts.xxh32_intdigest", len)
    cache = WordCache(pc.utf8_upper)
    for words in (
        ["ab", "cd", "ab"],
        ["cd", "", "ef", "ab", "longest"],
        [],
        ["ef", "é", ""],
    ):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(
            map(str.upper, words)
        )


def test_oversized_cached_word_does_not_affect_later_lookups():
    cache = WordCache(pc.binary_length)
    assert cache(pa.array(["x" * 10**6])).to_pylist() == [10**6]
    words = pa.array(map(str, range(5000)))
    assert cache(words) == pc.binary_length(words)


def test_map_text_decodes_invalid_utf8_as_replacement_characters(spark):
    # Synthetic string with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_rows(
        invalid_df.select(map_text(invalid_df.text, "string", lambda: pc.utf8_upper))
    ) == [("A�B",)]


@pytest.mark.parametrize("links_per_task", [40, 10**6])
def test_connected_components_of_path_star_and_clique(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(3)
    nodes = rng.sample(range(-(2**61), 2**61), 300)
    ids = rng.sample(range(1000), 300)
    edges = [(n, n + 1) for n in range(119)] + [(120, n) for n in range(121, 280)]
    edges += [(a, b) for a in range(280, 298) for b in range(280, 298)] + [(298, 299)]
    result_df = components.assign_component_ids(
        create_local_dataframe(
            spark, zip(nodes, ids, strict=True), "node bigint, first_id bigint"
        ),
        create_local_dataframe(
            spark, [(nodes[a], nodes[b]) for a, b in edges], components.EDGE_SCHEMA
        ),
    )
    assert collect_sorted_rows(result_df) == sorted(
        zip(nodes, min_component_ids(ids, edges), strict=True)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_filter_by_keep_flags_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    flagged_rows = [
        (1, "a", True),
        (1, "b", False),
        (None, None, False),
        (2, None, True),
    ]
    flagged_rows += [(None, "c", True)] * 2
    docs = make_dataframe(spark, [row[:2] for row in flagged_rows])
    flags_df = create_local_dataframe(
        spark, flagged_rows, "x bigint, y string, z boolean"
    )
    filtered_df = filter_by_keep_flags(docs, ["doc_id", "text"], flags_df)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (2, None),
    ]
