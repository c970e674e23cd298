import os
import random
import zlib

import pytest

from quayside.llm import jobs
from quayside.llm.toxicity import CompressionDictionaries, drop_toxic, fit_toxicity
from quayside.operators import joins
from tests.llm.corpus import make_edge_case_rows, make_dataframe, prose, read
from tests.support import collect_sorted_rows, sort_rows

# Harmless stand-ins for insults, made up for these tests.
INSULTS = ["grobnik", "zwerp", "fläz"]
LABEL_SCHEMA = "doc_id bigint, is_toxic int"


def make_toxic_text(rng, num_words):
    words = prose(rng, num_words).split() + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


def fit(spark, rows, labels, **options):
    docs = make_dataframe(spark, rows)
    labels = make_dataframe(spark, labels, LABEL_SCHEMA)
    return fit_toxicity(docs, labels, label_column="is_toxic", **options)


def score_texts(spark, model, texts):
    docs = make_dataframe(spark, enumerate(texts))
    return [
        score
        for _, score in collect_sorted_rows(
            docs.select("doc_id", model.score(docs.text))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    duplicates = [f"{make_toxic_text(rng, 20)} quixotic jackdaw"] * 50
    toxic_texts = [*duplicates, *(make_toxic_text(rng, 60) for _ in range(40))]
    rows = make_edge_case_rows([*toxic_texts, *(prose(rng, 60) for _ in range(200))])
    labels = [(doc_id, int(doc_id in range(len(toxic_texts)))) for doc_id, _ in rows]
    return fit(spark, rows, [*labels, (0, 0), (100, None), (101, 7), (10**9, 1)])


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark, model):
    rng = random.Random(8)
    texts = [
        make_toxic_text(rng, 50),
        "“GROBNIK!” (Fläz)",
        f"{prose(rng, 100_000)} {make_toxic_text(rng, 9)}",
    ]
    assert all(0.5 < score <= 1 for score in score_texts(spark, model, texts))


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert score_texts(spark, model, ["quixotic jackdaw quixotic"])[0] < 0.5


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, model):
    clean_rows = make_edge_case_rows()
    docs = make_dataframe(
        spark, [*clean_rows, (-1, make_toxic_text(random.Random(9), 30))]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(clean_rows)
    assert drop_toxic(make_dataframe(spark, []), model).collect() == []


def test_texts_without_words_share_the_lowest_score(spark, model):
    *empty_scores, clean_score = score_texts(
        spark, model, [None, "", "?!", "kalo miren"]
    )
    assert len(set(empty_scores)) == 1
    assert 0 <= empty_scores[0] <= clean_score


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 3), ([(n, 0) for n in range(20)], 1 / (20 + 3))]
)
def test_model_without_toxic_examples_flags_nothing(spark, labels, share):
    model = fit(spark, [(n, "kalo") for n, _ in labels], labels, max_examples=5)
    assert score_texts(spark, model, ["zwerp zwerp", None]) == pytest.approx(
        [share, share]
    )


def test_subsampled_fit_is_independent_of_row_order_and_join_strategy(
    spark, monkeypatch
):
    rng = random.Random(14)
    rows = [
        (n, make_toxic_text(rng, 60) if n % 3 == 0 else prose(rng, 60))
        for n in range(600)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(600)]
    model = fit(spark, rows, labels, max_examples=50)
    assert [
        score >= 0.5 for score in score_texts(spark, model, dict(rows).values())
    ] == [1, 0, 0] * 200
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    refitted = fit(spark, rows[::-1], labels, max_examples=50)
    assert (refitted.dictionaries, refitted.slope) == (
        model.dictionaries,
        pytest.approx(model.slope),
    )


def test_trains_on_a_single_window_per_class():
    dictionaries = CompressionDictionaries.train([b"a"], [b"b"])
    assert dictionaries.toxic != dictionaries.ordinary


def test_holdout_meets_recall_and_false_positive_rate_targets(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    results = jobs.score_toxicity(spark, data_dir).collect()
    assert len(results) == len(read(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )

    labels = dict(read(data_dir, "labels", "doc_id", "toxic"))
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in results
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(toxic_predictions) >= 0.9 * len(toxic_predictions)
    assert sum(clean_predictions) <= 0.02 * len(clean_predictions)
