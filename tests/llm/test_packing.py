import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import jobs, packing_plan
from quayside.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    make_edge_case_rows,
    make_dataframe,
    prose,
    read,
    vocabulary_file,
)
from tests.support import collect_sorted_rows


def assert_valid_packing(pieces, rows, window, tokenizer_name=jobs.PACKING_TOKENIZER):
    """Assert that every token is packed exactly once with no gaps, and return sequence lengths."""
    tokenizer = Tokenizer.from_file(vocabulary_file(tokenizer_name))
    ids_by_doc = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in rows
    }
    placement_counts = {
        doc_id: np.zeros(len(ids), int) for doc_id, ids in ids_by_doc.items()
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        span = slice(piece.start, piece.start + piece.length)
        checksum = zlib.crc32(piece.ids) if "ids" in piece else piece.ids_crc32
        assert checksum == zlib.crc32(np.array(ids_by_doc[piece.doc_id][span], "<u4"))
        assert (
            piece.doc_tokens == len(ids_by_doc[piece.doc_id]) >= span.stop > span.start
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        placement_counts[piece.doc_id][span] += 1
    for doc_id, row_count in Counter(doc_id for doc_id, _ in rows).items():
        assert (placement_counts[doc_id] == row_count).all()
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert all(length <= window for length in sequence_lengths.values())
    return list(sequence_lengths.values())


def test_integer_partitions_match_brute_force():
    candidates = (
        sizes
        for depth in (1, 2, 3)
        for sizes in itertools.combinations_with_replacement(range(12, 0, -1), depth)
    )
    assert sorted(packing_plan.integer_partitions(12, 3)) == sorted(
        s for s in candidates if sum(s) == 12
    )


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (15, 60)).astype(float)
    target = rng.exponential(10**seed, 15)
    solution = packing_plan.nonnegative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix / target.max()
    assert (solution >= 0).all() and (negative_gradient < 1e-8).all()
    assert negative_gradient[solution > 0] == pytest.approx(0, abs=1e-8)


def test_solver_finds_optimal_packing_missed_by_longest_first():
    patterns = packing_plan.plan_patterns({4: 10**9, 3: 2 * 10**9}, window=10, depth=3)
    assert patterns == [((4, 3, 3), 10**9)]


@settings(deadline=None, max_examples=50)
@given(st.data(), st.sampled_from([1, 7, 64, 777, 2048]))
def test_plan_uses_every_piece_exactly_once(data, window):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**10))
    )
    packed_counts = Counter()
    for lengths, repeats in packing_plan.plan_patterns(histogram, window, 3):
        assert sum(lengths) <= window and repeats > 0
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == histogram


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_edge_cases_and_skewed_lengths_efficiently(spark, name):
    rng = random.Random(11)
    rows = make_edge_case_rows(
        ["word " * 140] * 100 + [prose(rng, num_words) for num_words in range(200)]
    )
    pieces = pack_documents(
        make_dataframe(spark, rows), vocabulary_file(name), 1, window=256
    ).collect()
    assert min(assert_valid_packing(pieces, rows, 256, name)[:-1]) >= 0.98 * 256


def test_short_documents_can_be_packed_unsplit_regardless_of_input_order(spark):
    rows = [(n, "word " * (n % 23)) for n in range(100)]
    tokenizer_file = vocabulary_file(jobs.PACKING_TOKENIZER)
    first, second = (
        pack_documents(
            make_dataframe(spark, input_rows),
            tokenizer_file,
            1,
            window=32,
            max_padding=1,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert_valid_packing(first, rows, 32)
    assert len(first) == len(rows)
    assert sorted(first) == sorted(second)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 1, [8, 9]), (0, 0, [7]), (1, 0, [5, 49_000, 5, 1])]
    pieces = spark.createDataFrame(
        [
            (n, offset, len(ids), np.array(ids, "<u4").tobytes())
            for n, offset, ids in rows
        ],
        "sequence_id long, offset long, length long, ids binary",
    )
    assert collect_sorted_rows(assemble_sequences(pieces, pad_id=0, window=6)) == [
        (0, [7, 8, 9, 0, 0, 0], [1, 2]),
        (1, [5, 49_000, 5, 1], [4]),
    ]


def test_empty_input(spark):
    assert jobs.pack_corpus(make_dataframe(spark, [])).collect() == []


def test_job_padding_is_at_most_one_percent(spark, medium_dir):
    rows = read(medium_dir, "documents", "doc_id", "text")
    lengths = assert_valid_packing(
        jobs.build_packed_pieces(spark, medium_dir).collect(), rows, 2048
    )
    assert sum(lengths) >= 0.99 * 2048 * len(lengths)
