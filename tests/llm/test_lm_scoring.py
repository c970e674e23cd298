import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from quayside.llm import gram_counts, jobs
from quayside.llm.gram_counts import BlockNgrams, lookup_ngram_counts
from quayside.llm.lm_scoring import cross_entropy_difference, build_shared_vocabulary
from tests.llm.corpus import make_edge_case_rows, make_dataframe, prose, read
from tests.support import collect_sorted_rows, sort_rows


def reference_scores(rows, target, order):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_vocabulary(texts):
        word_counts = Counter(word for text in texts for word in tokenize(text))
        return {word for word, n in word_counts.items() if n >= 2}

    background = [text for _, text in rows]
    vocabulary = build_vocabulary(target) | build_vocabulary(background)

    def extract_ngrams(text):
        tokens = (
            ["|"] * (order - 1)
            + [w if w in vocabulary else "?" for w in tokenize(text)]
            + ["|"]
        )
        return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]

    def fit(texts):
        counts_by_context = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in extract_ngrams(text)):
            for start in range(order):
                counts_by_context[ngram[start:-1]][ngram[-1]] += 1
        return {
            context: (counts, counts.total())
            for context, counts in counts_by_context.items()
        }

    def compute_surprisal(ngram, model, held_out):
        prob = 1 / (len(vocabulary) + 2)
        for context in (ngram[start:-1] for start in reversed(range(order))):
            if context in model:
                counts, total = model[context]
                prob = (counts[ngram[-1]] - held_out + 50 * prob) / (
                    total - held_out + 50
                )
        return -math.log2(prob)

    models = (fit(target), 0), (fit(background), 1)
    for doc_id, text in rows:
        ngrams = extract_ngrams(text)
        target_bits, background_bits = (
            sum(compute_surprisal(ngram, *model) for ngram in ngrams) / len(ngrams)
            for model in models
        )
        yield doc_id, len(
            ngrams
        ), target_bits, background_bits, target_bits - background_bits


def assert_matches_reference(result_df, rows, target, *model_args):
    expected = sort_rows(reference_scores(rows, target, *model_args))
    assert collect_sorted_rows(result_df) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


@pytest.mark.parametrize(
    ("order", "min_share", "shard_size"),
    [(1, 1e-6, 10**6), (2, 1e-3, 50), (3, 1e-6, 2000)],
)
def test_scores_match_reference_for_any_shard_size(
    spark, monkeypatch, order, min_share, shard_size
):
    monkeypatch.setattr(gram_counts, "GRAMS_PER_SHARD", shard_size)
    rng = random.Random(10)
    target = [None, "", *(prose(rng, 40) for _ in range(20))]
    rows = make_edge_case_rows([target[2], *(prose(rng, 50) for _ in range(30))])
    input_dfs = make_dataframe(spark, rows), make_dataframe(spark, enumerate(target))
    result_df = cross_entropy_difference(*input_dfs, order=order, min_share=min_share)
    assert_matches_reference(result_df, rows, target, order)
    if order > 1:
        assert (
            min(
                result_df.where("n_tokens > 10").collect(), key=lambda row: row.score
            ).doc_id
            == 0
        )


def test_word_seen_twice_in_large_corpus_is_in_vocabulary(spark):
    rows = [(1, "seldom"), (2, "once"), (3, "seldom"), (4, "ka " * 2_100_000)]
    result_df = cross_entropy_difference(
        make_dataframe(spark, rows), make_dataframe(spark, [(1, "seldom ka ka")])
    )
    scores = dict(collect_sorted_rows(result_df, "doc_id", "target_bits"))
    assert scores[1] < scores[2]


@pytest.mark.parametrize(("order", "min_share"), [(2, 1), (3, 0.01), (30, 0.01)])
def test_counts_are_exact_for_rare_words_long_words_and_high_order_ngrams(
    spark, monkeypatch, order, min_share
):
    monkeypatch.setattr(gram_counts, "GRAMS_PER_SHARD", 1000)
    rng = random.Random(11)
    target = [prose(rng, 40) for _ in range(10)]
    texts = [target[0], *(f"{prose(rng, 50)} {'lo' * 40}" for _ in range(20))]
    rows = list(enumerate([*texts, *texts[:3]]))
    input_dfs = make_dataframe(spark, rows), make_dataframe(spark, enumerate(target))
    result_df = cross_entropy_difference(*input_dfs, order=order, min_share=min_share)
    assert_matches_reference(result_df, rows, target, order)


def test_empty_tables(spark):
    rows = [(1, "one two two")]
    assert (
        cross_entropy_difference(
            make_dataframe(spark, []), make_dataframe(spark, rows)
        ).collect()
        == []
    )
    assert (
        cross_entropy_difference(
            make_dataframe(spark, []), make_dataframe(spark, [])
        ).collect()
        == []
    )
    result_df = cross_entropy_difference(
        make_dataframe(spark, rows), make_dataframe(spark, [])
    )
    assert_matches_reference(result_df, rows, [], 2)


def test_supports_string_ids(spark):
    rows = [("a", "one two two"), (None, "two one"), ("a", None)]
    docs = make_dataframe(spark, rows, "name string, text string")
    result_df = cross_entropy_difference(docs, docs, id_column="name")
    assert_matches_reference(result_df, rows, [text for _, text in rows], 2)


def test_vocabulary_includes_frequent_words_from_both_corpora_with_ties(spark):
    target = make_dataframe(spark, [(1, "z z z c c b b a")])
    docs = make_dataframe(spark, [(1, "y y y y x x z a"), (2, None), (3, "y y")])
    vocabulary, rare_words = build_shared_vocabulary(docs, target, "text", 2, 0.2)
    assert vocabulary.words.to_pylist() == ["b", "c", "y", "z"]
    assert vocabulary.counts["target"].tolist() == [0, 1, 1, 2, 2, 0, 3]
    assert vocabulary.counts["background"].tolist() == [0, 1, 3, 0, 0, 6, 1]
    assert collect_sorted_rows(rare_words, "word", "token", "target", "background") == [
        ("x", 7, 0, 2)
    ]
    assert (vocabulary.base, vocabulary.totals) == (8, {"target": 9, "background": 13})
    with pytest.raises(ValueError, match="order"):
        cross_entropy_difference(target, target, order=0)
    with pytest.raises(ValueError, match="share"):
        cross_entropy_difference(target, target, min_share=0)


def test_counts_are_exact_when_messages_exceed_shard_buffer(spark):
    rng = np.random.default_rng(3)
    shard_size = gram_counts.GRAMS_PER_SHARD
    # Skew the data so that a single n-gram makes up a third of every block.
    blocks = {
        block_id: np.append(
            rng.integers(1, shard_size, shard_size // 2),
            np.ones(shard_size // 4, np.int64),
        )
        for block_id in (None, 0, 1, 2, 3)
    }
    batches = [
        BlockNgrams(ngrams, 1).messages(block_id) for block_id, ngrams in blocks.items()
    ]
    messages_df = spark.createDataFrame(pa.Table.from_batches(batches))
    responses = lookup_ngram_counts(messages_df, 2).where(F.col("block") == 2).toArrow()
    corpora = {
        "target": blocks.pop(None),
        "background": np.concatenate(list(blocks.values())),
    }
    for model, ngrams in corpora.items():
        expected = np.bincount(ngrams, minlength=shard_size)[blocks[2]]
        assert np.array_equal(
            BlockNgrams(blocks[2], 1).totals(responses, model), expected
        )


def test_job_matches_brute_force(spark, small_dir):
    rows = read(small_dir, "documents", "doc_id", "text")
    target = [text for (text,) in read(small_dir, "benchmark", "text")]
    assert_matches_reference(
        jobs.score_target_similarity(spark, small_dir), rows, target, 2
    )
