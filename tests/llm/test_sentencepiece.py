import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quayside.llm import jobs
from quayside.llm.piece_lattice import BPE, UNIGRAM, Segmenter
from quayside.llm.sentencepiece_codec import SentencePieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_dataframe,
    get_query_plan,
    prose,
    read,
    vocabulary_file,
)
from tests.support import evaluate, collect_sorted_rows, sort_rows


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(vocabulary_file(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model.pieces, model.byte_ids, BPE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_file(jobs.PIECE_MODEL))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text("aenst =-.\r", min_size=1, max_size=60) | st.text(min_size=1),
        max_size=20,
    )
)
def test_bpe_lattice_segmentation_matches_sentencepiece(segmenter, library, texts):
    normalized = pa.array([" " + text.replace("▁", " ") for text in texts], pa.string())
    assert segmenter.encode(normalized).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=10))
def test_unigram_finds_highest_scoring_segmentation(word):
    scores = {
        "a": -3,
        "b": -3.1,
        "é": -4,
        "ab": -4.5,
        "ba": -3.7,
        "aba": -7,
        "bé": -5,
        "aaa": -9.5,
    }
    id_to_piece = dict(enumerate(scores, 256))
    pieces = {text: (piece_id, scores[text]) for piece_id, text in id_to_piece.items()}

    def find_best_score(suffix):
        prefixes = (text for text in scores if suffix.startswith(text))
        return max(
            (scores[text] + find_best_score(suffix[len(text) :]) for text in prefixes),
            default=0,
        )

    ids, fallback_ids = (
        Segmenter(pieces, range(256), UNIGRAM).encode(pa.array([word, "ü"])).to_pylist()
    )
    assert "".join(map(id_to_piece.get, ids)) == word
    assert sum(scores[id_to_piece[piece_id]] for piece_id in ids) == pytest.approx(
        find_best_score(word)
    )
    assert bytes(fallback_ids) == "ü".encode()


def test_edge_cases_match_sentencepiece_and_round_trip(spark, model, library):
    rows = make_edge_case_rows([" " * 40 + "x" + " " * 7, "=" * 333, "a▁b"])
    docs = make_dataframe(spark, rows)
    ids = model.encode(spark, docs.text)
    expected = [
        (n, library.encode(text or ""), (text or "").replace("▁", " "))
        for n, text in rows
    ]
    assert collect_sorted_rows(
        docs.select("doc_id", ids, model.decode(ids))
    ) == sort_rows(expected)


def test_unigram_model_is_detected_and_matches_sentencepiece(spark, library, tmp_path):
    # Synthetic model: the same pieces and scores, plus a protobuf field setting the type to unigram.
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(library.serialized_model_proto() + b"\x12\x02\x18\x01")
    model = SentencePieceModel.load(str(model_file))
    assert model.algorithm == UNIGRAM
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(random.Random(4), 60)]))
    unigram_processor = SentencePieceProcessor(model_file=str(model_file))
    assert unigram_processor.encode(rows[-1][1]) != library.encode(rows[-1][1])
    docs = make_dataframe(spark, rows)
    actual = collect_sorted_rows(docs.select("doc_id", model.encode(spark, docs.text)))
    assert actual == [(n, unigram_processor.encode(text or "")) for n, text in rows]


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = model.byte_ids[0xC3]
    id_arrays = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**6],
        [*hello_ids, 0],
        [lead_byte_id],
    ]
    decoded = evaluate(spark, id_arrays, "array<int>", model.decode)
    assert decoded == [None, "", "Hello", "Hello", "Hello ⁇ ", "�"]


def test_empty_input(spark, model):
    docs = make_dataframe(spark, [])
    assert docs.select(model.encode(spark, docs.text)).collect() == []


def test_job_matches_sentencepiece_in_single_pass(spark, small_dir, library, capsys):
    result_df = jobs.encode_with_sentencepiece(spark, small_dir)
    plan = get_query_plan(result_df, capsys)
    assert list(map(plan.count, ["ArrowEvalPython", "partitioning(", "from_json"])) == [
        1,
        0,
        0,
    ]
    ids = {
        n: library.encode(text)
        for n, text in read(small_dir, "documents", "doc_id", "text")
    }
    assert collect_sorted_rows(result_df) == [
        (n, ids[n], len(ids[n]), True) for n in sorted(ids)
    ]
