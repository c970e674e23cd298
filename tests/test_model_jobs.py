"""Test jobs with no SQL equivalent using reference code, holdout accuracy and round trips."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quayside.learning.cases import WeightedDataset
from quayside.learning.models import TreeNode
from quayside.learning.training import MODEL_TYPES, train
from quayside.plans.evaluation import jobs as evaluation
from quayside.plans.features.encoding import FEATURES
from quayside.plans.holdout import Holdout
from quayside.plans.loading.jobs import positional_load_unlabelled
from quayside.plans.models import jobs as models
from quayside.plans.models.scorer import Scorer
from quayside.plans.profiling.jobs import describe_summary
from quayside.plans.tables import load, table_path
from quayside.plans.workflow import run_workflow
from quayside.session import create_local_dataframe
from tests import brute_force
from tests.brute_force import ReferenceDataset
from tests.support import run_reference_sql, collect_sorted_rows, write_tables


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def usable(data_dir):
    return ReferenceDataset.usable(data_dir)


@pytest.fixture(scope="module")
def training(usable):
    return usable.lots_in(0, 80)


@pytest.fixture(scope="module")
def held_out(usable):
    return usable.lots_in(80, 100)


@pytest.fixture(scope="module")
def predicted(spark, data_dir):
    """Return each classifier's test set predictions, sorted by passenger ID."""
    outputs = {
        kind: getattr(models, kind)(spark, data_dir).toArrow() for kind in MODEL_TYPES
    }
    return {
        kind: table.sort_by("passengerid").to_pandas()
        for kind, table in outputs.items()
    }


@pytest.fixture(scope="module")
def right(predicted):
    return {
        kind: table.prediction == table.survived for kind, table in predicted.items()
    }


def collect_by_key(df, key):
    return {row[key]: row for row in df.collect()}


def reference_probabilities(spark, kind, training, x):
    """Compute reference probabilities for ``x``, using the library only to fit trees."""
    if kind == "logistic_regression":
        optimal_weights = brute_force.fit_logistic_regression(training)
        return brute_force.sigmoid(brute_force.with_intercept(x) @ optimal_weights)
    if kind == "naive_bayes":
        negative_scores, positive_scores = brute_force.bayes_scores(training, x)
        return brute_force.sigmoid(positive_scores - negative_scores)
    rows = np.column_stack([training.x, training.y]).astype(int).tolist()
    df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} int" for name in [*FEATURES, "y"])
    )
    trees = train(WeightedDataset.count(df, FEATURES, "y"), kind).trees
    return np.mean([brute_force.leaf_probabilities(tree, x) for tree in trees], axis=0)


@pytest.fixture(scope="module")
def unlabelled(spark, data_dir, usable):
    """Return each classifier's probabilities for scorable unlabelled passengers, indexed by ID."""
    scorable = run_reference_sql(data_dir, "scorable_rows").filter(
        pc.field("list") == "unlabelled"
    )
    x = np.array(scorable["x"].to_pylist())
    probabilities = {
        kind: reference_probabilities(spark, kind, usable, x) for kind in MODEL_TYPES
    }
    return pd.DataFrame(probabilities, scorable["passengerid"].to_numpy()).sort_index()


@pytest.fixture(scope="module")
def small_comparison(spark, small_dir):
    return collect_by_key(evaluation.model_comparison(spark, small_dir), "model")


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_every_test_passenger_gets_one_consistent_prediction(predicted, held_out, kind):
    table = predicted[kind]
    assert table.passengerid.tolist() == held_out.ids.tolist()
    assert table.survived.tolist() == held_out.y.tolist()
    assert table.probability.between(0, 1).all()
    assert ((table.probability > 0.5) == table.prediction).all()
    assert (table.groupby(list(held_out.x.T)).probability.nunique() == 1).all()


def test_classifiers_outperform_baseline(spark, medium_dir):
    results = collect_by_key(evaluation.model_comparison(spark, medium_dir), "model")
    baseline = run_reference_sql(medium_dir, "holdout_accuracy")["baseline_accuracy"][
        0
    ].as_py()
    assert all(result.accuracy > baseline + 0.1 for result in results.values())
    assert results["random_forest"].accuracy >= results["decision_tree"].accuracy - 0.02


def test_decision_tree_is_greedy_and_rules_match_predictions(
    spark, data_dir, training, held_out, predicted
):
    rules = collect_by_key(models.decision_tree_rules(spark, data_dir), "node_path")

    def build_node(path):
        rule = rules[path]
        assert rule.prediction == (2 * rule.survivors > rule.train_rows)
        children = (
            tuple(build_node(path + side) for side in "LR") if rule.feature else ()
        )
        return TreeNode(
            rule.train_rows, rule.survivors, rule.feature, rule.threshold, children
        )

    root = build_node("T")
    assert len(list(root.walk())) == len(rules)
    brute_force.assert_greedy_tree(root, training, depth=5)
    expected = brute_force.leaf_probabilities(root, held_out.x)
    assert predicted["decision_tree"].probability.tolist() == expected.tolist()


def test_random_forest_averages_twenty_trees_and_ranks_features(
    spark, data_dir, held_out, predicted
):
    forest = train(Holdout.of(load(spark, data_dir)).training, "random_forest")
    assert len(forest.trees) == 20
    assert max(len(path) for tree in forest.trees for path, _ in tree.walk()) == 6
    expected = np.mean(
        [brute_force.leaf_probabilities(tree, held_out.x) for tree in forest.trees],
        axis=0,
    )
    assert predicted["random_forest"].probability.to_numpy() == pytest.approx(expected)

    ranking = models.forest_feature_importance(spark, data_dir).collect()
    importances = [row.importance for row in ranking]
    assert {row.feature: row.importance for row in ranking} == forest.importances()
    assert importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)
    assert ranking[0].feature in ("sex", "title")


def test_logistic_regression_converges_to_optimum(
    spark, data_dir, training, held_out, predicted
):
    optimal_weights = brute_force.fit_logistic_regression(training)
    expected = brute_force.sigmoid(
        brute_force.with_intercept(held_out.x) @ optimal_weights
    )
    assert predicted["logistic_regression"].probability.to_numpy() == pytest.approx(
        expected, rel=1e-3
    )

    terms = models.logistic_coefficients(spark, data_dir).collect()
    weights = np.array([term.coefficient for term in terms])
    assert [term.term for term in terms] == ["intercept", *FEATURES]
    assert [term.odds_ratio for term in terms] == pytest.approx(np.exp(weights))
    assert terms[0].train_rows == len(training.y)
    assert 0 < terms[0].iterations <= 100
    assert terms[0].log_loss == pytest.approx(
        brute_force.mean_log_loss(training, weights)
    )
    assert (
        terms[0].log_loss <= brute_force.mean_log_loss(training, optimal_weights) + 1e-8
    )


def test_model_comparison_matches_per_model_predictions(
    spark, data_dir, training, held_out, right
):
    assert collect_sorted_rows(evaluation.model_comparison(spark, data_dir)) == sorted(
        (kind, len(training.y), len(held_out.y), is_correct.sum(), is_correct.mean())
        for kind, is_correct in right.items()
    )


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_accuracy_reports_use_requested_model_type(
    spark, small_dir, small_comparison, kind
):
    expected = small_comparison[kind]
    assert collect_sorted_rows(evaluation.accuracy(spark, small_dir, kind)) == [
        expected[2:]
    ]
    assert (
        evaluation.holdout_accuracy(spark, small_dir, kind).first()[:3] == expected[2:]
    )


def test_detailed_reports_use_requested_model_type(
    spark, data_dir, predicted, right, unlabelled
):
    kind = "logistic_regression"
    segments, buckets, threshold_curve, learning_curve, joined = (
        job(spark, data_dir, kind).toArrow().to_pandas()
        for job in (
            evaluation.accuracy_by_segment,
            evaluation.calibration_histogram,
            evaluation.threshold_curve,
            evaluation.learning_curve,
            evaluation.prediction_truth_join,
        )
    )
    assert (
        segments.correct.sum()
        == learning_curve.set_index("folds_used").correct[4]
        == right[kind].sum()
    )
    assert threshold_curve.set_index("threshold_pct").accuracy[50] == right[kind].mean()
    probability_sum = (buckets.test_rows * buckets.mean_probability).sum()
    assert probability_sum == pytest.approx(predicted[kind].probability.sum())
    assert (
        joined.prediction.tolist()
        == (unlabelled[kind][joined.passengerid] > 0.5).tolist()
    )


def test_full_scoring_output(spark, data_dir, training, held_out, predicted):
    table = (
        models.full_scoring_output(spark, data_dir)
        .toArrow()
        .sort_by("passengerid")
        .to_pandas()
    )
    tree, forest, regression, bayes = (
        table[table.model == kind] for kind in MODEL_TYPES
    )
    for kind, rows in table.groupby("model"):
        assert np.array_equal(np.stack(rows.features), held_out.x)
        assert rows.prediction.tolist() == predicted[kind].prediction.tolist()
        np.testing.assert_allclose(rows.probability_1, predicted[kind].probability)
        np.testing.assert_allclose(rows.probability_0, 1 - rows.probability_1)

    leaf_rules = (
        models.decision_tree_rules(spark, data_dir).where("feature IS NULL").collect()
    )
    leaf_class_counts = {
        (leaf.train_rows - leaf.survivors, leaf.survivors) for leaf in leaf_rules
    }
    assert set(zip(tree.raw_0, tree.raw_1, strict=True)) <= leaf_class_counts
    for rows in (tree, forest):
        np.testing.assert_allclose(
            rows.raw_1 / (rows.raw_0 + rows.raw_1), rows.probability_1
        )
    np.testing.assert_allclose(forest.raw_0 + forest.raw_1, 20)
    np.testing.assert_allclose(
        brute_force.sigmoid(regression.raw_1), regression.probability_1
    )
    np.testing.assert_allclose(regression.raw_0, -regression.raw_1)
    expected_scores = brute_force.bayes_scores(training, held_out.x)
    np.testing.assert_allclose([bayes.raw_0, bayes.raw_1], expected_scores)


def test_confusion_metrics(spark, data_dir, predicted):
    for kind, row in collect_by_key(
        evaluation.confusion_metrics(spark, data_dir), "model"
    ).items():
        counts = predicted[kind].value_counts(["survived", "prediction"])
        expected = [counts.get(pair, 0) for pair in ((1, 1), (1, 0), (0, 1), (0, 0))]
        assert [row.true_pos, row.false_neg, row.false_pos, row.true_neg] == expected


def test_model_agreement(spark, data_dir, right):
    pairs = evaluation.model_agreement(spark, data_dir).collect()
    assert len(pairs) == 6
    for pair in pairs:
        assert MODEL_TYPES.index(pair.model_a) < MODEL_TYPES.index(pair.model_b)
        a, b = right[pair.model_a], right[pair.model_b]
        expected_counts = [
            (a & b).sum(),
            (a & ~b).sum(),
            (~a & b).sum(),
            (~a & ~b).sum(),
        ]
        assert pair[2:] == (len(a), *expected_counts, (a == b).mean())


def test_cross_validation(spark, data_dir, usable, right):
    results = evaluation.cross_validated_accuracy(spark, data_dir).toArrow().to_pandas()
    assert len(results) == 20
    means = results.groupby("model").accuracy.transform("mean")
    assert results.mean_accuracy.to_numpy() == pytest.approx(means.to_numpy())
    for row in results.itertuples():
        in_fold = usable.lots // 20 == row.fold
        assert (row.train_rows, row.test_rows) == ((~in_fold).sum(), in_fold.sum())
        if row.fold == 4:
            assert row.correct == right[row.model].sum()
        if row.fold < 4 or row.model == "naive_bayes":
            expected = reference_probabilities(
                spark, row.model, usable.where(~in_fold), usable.x[in_fold]
            )
            assert row.correct == ((expected > 0.5) == usable.y[in_fold]).sum()


def test_learning_curve(spark, data_dir, usable, held_out):
    def expected_row(num_folds):
        train_set = usable.lots_in(0, 20 * num_folds)
        correct = brute_force.count_bayes_correct(train_set, held_out)
        return (
            num_folds,
            len(train_set.y),
            len(held_out.y),
            correct,
            correct / len(held_out.y),
        )

    assert collect_sorted_rows(evaluation.learning_curve(spark, data_dir)) == [
        expected_row(n) for n in (1, 2, 3, 4)
    ]


def test_tree_depth_search(spark, data_dir, usable, held_out):
    train_set = usable.lots_in(0, 60)
    val_set = usable.lots_in(60, 80)
    (root,) = train(
        Holdout.of(load(spark, data_dir)).fitting, "decision_tree", maxDepth=10
    ).trees
    brute_force.assert_greedy_tree(root, train_set, depth=10)

    def accuracy(depth, dataset):
        return (
            (brute_force.leaf_probabilities(root.cut(depth), dataset.x) > 0.5)
            == dataset.y
        ).mean()

    best_depth = max(range(1, 11), key=lambda depth: (accuracy(depth, val_set), -depth))
    assert collect_sorted_rows(evaluation.tree_depth_search(spark, data_dir)) == [
        (
            depth,
            len(train_set.y),
            len(val_set.y),
            accuracy(depth, train_set),
            accuracy(depth, val_set),
            depth == best_depth,
            accuracy(depth, held_out) if depth == best_depth else None,
        )
        for depth in range(1, 11)
    ]


def test_backward_feature_elimination(spark, data_dir, usable):
    train_set = usable.lots_in(0, 60)
    val_set = usable.lots_in(60, 80)
    remaining, dropped, expected = FEATURES, None, []
    for step in range(6):
        correct = brute_force.count_bayes_correct(train_set, val_set, remaining)
        expected.append(
            (step, dropped, ",".join(remaining), correct, correct / len(val_set.y))
        )
        subsets = {
            name: tuple(other for other in remaining if other != name)
            for name in remaining
        }
        scores = {
            name: brute_force.count_bayes_correct(train_set, val_set, subsets[name])
            for name in remaining
        }
        dropped = max(remaining, key=scores.get)
        remaining = subsets[dropped]
    assert (
        collect_sorted_rows(evaluation.backward_feature_elimination(spark, data_dir))
        == expected
    )


def test_score_unlabelled(spark, data_dir, unlabelled):
    scores = models.score_unlabelled(spark, data_dir).toArrow().sort_by("passengerid")
    expected = run_reference_sql(data_dir, "stream_scoring").sort_by("passengerid")
    assert scores["scored"].equals(expected["scored"])
    assert scores["naive_bayes"].equals(expected["prediction"])
    assert all(scores[kind].is_valid().equals(scores["scored"]) for kind in MODEL_TYPES)
    scored = scores.filter(scores["scored"]).to_pandas()
    assert (scored.random_forest == scored.decision_tree).mean() >= 0.85
    assert (
        scored.set_index("passengerid")[list(MODEL_TYPES)] == (unlabelled > 0.5)
    ).all(axis=None)


def test_reported_outcome_scorecard(spark, data_dir, unlabelled):
    outcomes = (
        run_reference_sql(data_dir, "latest_outcomes")
        .to_pandas()
        .set_index("passengerid")
    )
    matched = unlabelled.join(outcomes, how="inner")
    scorecard = collect_by_key(
        evaluation.reported_outcome_scorecard(spark, data_dir), "model"
    )
    for kind in MODEL_TYPES:
        probability = matched[kind].to_numpy().round(12)
        label = matched.survived.to_numpy()
        is_correct = (probability > 0.5) == label
        concordance = (
            1 + np.sign(probability[label == 1, None] - probability[label == 0])
        ) / 2
        expected_counts = (
            len(unlabelled),
            len(matched),
            len(outcomes) - len(matched),
            is_correct.sum(),
        )
        assert scorecard[kind][1:5] == expected_counts
        expected_metrics = (
            is_correct.mean(),
            ((probability - label) ** 2).mean(),
            concordance.mean(),
        )
        assert scorecard[kind][5:] == pytest.approx(expected_metrics)


def test_saved_model_scores_match_reference(spark, data_dir, usable, tmp_path):
    actual = collect_sorted_rows(
        models.saved_model_scoring(spark, data_dir, str(tmp_path))
    )
    scorable = run_reference_sql(data_dir, "scorable_rows").to_pandas(
        integer_object_nulls=True
    )
    scorable = scorable[
        (scorable["list"] == "positional") & scorable.passengerid.notna()
    ]
    log_odds = brute_force.with_intercept(
        np.stack(scorable.x)
    ) @ brute_force.fit_logistic_regression(usable)
    expected = sorted(
        zip(scorable.passengerid, brute_force.sigmoid(log_odds), strict=True)
    )
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1] for row in actual] == pytest.approx(
        [row[1] for row in expected], rel=1e-3
    )

    raw_df = positional_load_unlabelled(spark, data_dir)
    assert (
        collect_sorted_rows(
            models.score_with_saved_model(raw_df, str(tmp_path / "model"))
        )
        == actual
    )


def test_saved_model_scores_without_training_data(spark, awkward_dir, tmp_path):
    initial_df = models.saved_model_scoring(spark, awkward_dir, str(tmp_path / "first"))
    shutil.copy(table_path(awkward_dir, "positional_unlabelled"), tmp_path)
    model_dir = str(tmp_path / "first" / "model")
    rescored_df = models.saved_model_scoring(spark, str(tmp_path), model_dir=model_dir)
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(initial_df)


def test_scorer_save_load_round_trip(spark, awkward_dir, tmp_path):
    scorer = Scorer.fit(load(spark, awkward_dir), "decision_tree")
    scorer.save(spark, str(tmp_path / "model"))
    assert Scorer.load(spark, str(tmp_path / "model")) == scorer


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    test_ids = set(ReferenceDataset.usable(awkward_dir).lots_in(80, 100).ids.tolist())
    flipped_rows = [
        (
            {**row, "survived": 1 - row["survived"]}
            if row["passengerid"] in test_ids
            else row
        )
        for row in pq.read_table(table_path(awkward_dir, "passengers")).to_pylist()
    ]
    flipped_dir = write_tables(tmp_path, passengers=flipped_rows)
    before_df, after_df = (
        models.decision_tree(spark, path) for path in (awkward_dir, flipped_dir)
    )
    assert collect_sorted_rows(before_df.drop("survived")) == collect_sorted_rows(
        after_df.drop("survived")
    )


def test_summary_formats_profile_statistics_as_strings(spark, awkward_dir):
    summary = collect_by_key(describe_summary(spark, awkward_dir), "summary")
    profile_rows = run_reference_sql(awkward_dir, "profile_report").to_pylist()
    profile = {row["column_name"]: row for row in profile_rows}
    assert list(summary) == ["count", "mean", "stddev", "min", "max"]
    for name, expected in profile.items():
        assert int(summary["count"][name]) == expected["filled_rows"]
    assert float(summary["mean"].age) == pytest.approx(profile["age"]["mean"])
    assert float(summary["stddev"].fare) == pytest.approx(profile["fare"]["stddev"])
    assert float(summary["min"].fare) == profile["fare"]["min_number"]
    assert (summary["mean"].cabin, summary["max"].cabin) == (
        None,
        profile["cabin"]["max_text"],
    )
    assert (summary["min"].pclass, summary["max"].pclass) == ("-1", "17")


def test_summary_preserves_bigint_id_precision(spark, tmp_path):
    ids = [2**60 + 1, 2**60 + 15_001]
    data_dir = write_tables(tmp_path, passengers=[{"passengerid": n} for n in ids])
    summary = collect_by_key(describe_summary(spark, data_dir), "summary")
    assert [summary["min"].passengerid, summary["max"].passengerid] == list(
        map(str, ids)
    )
