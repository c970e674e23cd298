import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quayside.llm import bk_trees, jobs
from quayside.llm.simhash import (
    drop_simhash_duplicates,
    find_hamming_edges,
    simhash_components,
)
from quayside.operators import joins
from quayside.session import create_local_dataframe
from tests.llm.corpus import (
    make_edge_case_rows,
    make_dataframe,
    prose,
    read,
    min_component_ids,
)
from tests.support import collect_sorted_rows, sort_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_near_pairs(values, radius):
    pairs = combinations(range(len(values)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= radius
    ]


def reference_components(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_component_ids(ids, find_near_pairs(fingerprints, 3)),
            strict=True,
        )
    )


def make_near_duplicate_fingerprints(count):
    """Generate distinct fingerprints by flipping one to five bits of an earlier fingerprint."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return [to_signed_int64(value) for value in dict.fromkeys(fingerprints)]


def test_bk_tree_child_distances_are_unique_and_hold_for_all_descendants():
    values = np.array(make_near_duplicate_fingerprints(300))
    (parents,) = bk_trees.build_trees(pa.array([values])).to_pylist()
    distances = bk_trees.hamming_distance(values, values[parents])
    assert len(set(zip(parents, distances, strict=True))) == len(values)
    for node in range(len(values)):
        ancestor = node
        while ancestor:
            assert (
                bk_trees.hamming_distance(values[[node]], values[[parents[ancestor]]])
                == distances[ancestor]
            )
            ancestor = parents[ancestor]


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_matches_brute_force_within_each_shard(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_FRONTIER", 50)
    values = make_near_duplicate_fingerprints(200)
    shard_values = [values[:120], values[120:121], values[121:]]
    shards = pa.array(shard_values)
    results = bk_trees.search_trees(
        shards, bk_trees.build_trees(shards), shards, radius
    )
    expected = [
        (shard[a], shard[b])
        for shard in shard_values
        for a, b in find_near_pairs(shard, radius)
    ]
    pairs = [
        pair
        for queries, matches in results
        for pair in zip(queries, matches, strict=True)
    ]
    assert sorted(pairs) == sorted([*expected, *((b, a) for a, b in expected)])


@pytest.mark.parametrize(
    ("radius", "shard_size", "broadcast"), [(3, 16, 0), (4, 2048, 10**8)]
)
def test_sharded_bk_trees_preserve_connected_components(
    spark, monkeypatch, radius, shard_size, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast)
    values = make_near_duplicate_fingerprints(500)
    nodes = create_local_dataframe(spark, [(value,) for value in values], "node bigint")
    edges = find_hamming_edges(nodes, radius, shard_size).collect()
    actual = min_component_ids(
        values, [tuple(map(values.index, edge)) for edge in edges]
    )
    assert actual == min_component_ids(values, find_near_pairs(values, radius))


def test_components_and_deduplication_match_brute_force_on_edge_cases(spark):
    rng = random.Random(6)
    originals = [prose(rng, 400) for _ in range(6)]
    near_duplicates = [
        f"{text} {prose(rng, rng.randrange(12))}"
        for text in originals
        for _ in range(8)
    ]
    rows = make_edge_case_rows([*near_duplicates, originals[0].upper()])
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in reference_components(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10

    docs = make_dataframe(spark, rows)
    assert collect_sorted_rows(simhash_components(docs)) == sort_rows(expected)
    deduped_df = drop_simhash_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        {(component_id,) for _, _, component_id in expected}
    )


def test_empty_input(spark):
    assert simhash_components(make_dataframe(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    expected = reference_components(read(small_dir, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert collect_sorted_rows(
        jobs.find_simhash_duplicates(spark, small_dir)
    ) == sorted(expected_hex)
