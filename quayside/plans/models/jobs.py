"""Jobs that train the classifiers, inspect the fitted models, and predict survival.

Models are trained on valid rows only: passengers with a label of 0 or 1 and no null or negative
feature. All features are treated as numeric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.learning.cases import weighted_count
from quayside.learning.evaluation import log_loss
from quayside.learning.labels import LabelIndex
from quayside.learning.models import prediction_columns, predict_label, score
from quayside.learning.training import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
    feature_array,
    train,
    train_classifiers,
)
from quayside.operators.reshape import record
from quayside.plans.features.encoding import (
    FEATURES,
    is_scorable,
    is_trainable,
    prepare_features,
)
from quayside.plans.holdout import (
    Holdout,
    is_training,
    split_bucket,
    split_name,
    build_valid_cases,
)
from quayside.plans.loading.jobs import read_unlabelled_upload
from quayside.plans.models.scorer import Scorer
from quayside.plans.tables import KEY, LABEL, UNLABELLED_PASSENGERS, load
from quayside.session import create_local_dataframe
from quayside.sources.catalog import publish_table
from quayside.sources.csv import read_csv, write_csv
from quayside.sources.storage import make_shared_path


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split passengers about 80:20 into training and test sets by a deterministic hash of the id."""
    return load(spark, data_dir).select(
        KEY, split_bucket().alias("lot"), split_name().alias("side")
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows in the test set, and the valid rows used to measure accuracy."""
    test_df = prepare_features(load(spark, data_dir)).where(~is_training())
    valid_count = F.count_if(is_trainable()).alias("usable_rows")
    return test_df.agg(F.count("*").alias("test_rows"), valid_count)


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the label as class indices, by descending frequency in the training set."""
    labels = load(spark, data_dir).select(KEY, LABEL)
    return LabelIndex.fit(labels.where(is_training()), LABEL).encode(labels)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival on the test set with a decision tree (Gini impurity, depth five)."""
    return predict_test_set(load(spark, data_dir), DECISION_TREE)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival on the test set with a random forest of twenty bootstrapped trees."""
    return predict_test_set(load(spark, data_dir), RANDOM_FOREST)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival on the test set with an unregularised logistic regression."""
    return predict_test_set(load(spark, data_dir), LOGISTIC_REGRESSION)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival on the test set with multinomial naive Bayes."""
    return predict_test_set(load(spark, data_dir), NAIVE_BAYES)


def score_without_label(
    spark: SparkSession, data_dir: str, kind: str = NAIVE_BAYES
) -> DataFrame:
    """Return the features and all outputs of one model for the test set, without the label."""
    holdout = Holdout.of(load(spark, data_dir))
    output_columns = prediction_columns(train(holdout.training, kind))
    unlabelled = holdout.test_rows.drop(LABEL).withColumn(
        "features", feature_array(FEATURES)
    )
    return unlabelled.withColumns(output_columns).withColumn(
        "probability", F.col("probability_1")
    )


def full_scoring_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's raw scores, probabilities and prediction for every test row."""
    holdout = Holdout.of(load(spark, data_dir))
    output_structs = (
        record({"model": F.lit(kind), **prediction_columns(model)})
        for kind, model in train_classifiers(holdout.training).items()
    )
    feature_vector = feature_array(FEATURES).alias("features")
    scored = holdout.test_rows.drop(LABEL).select(
        KEY, feature_vector, F.inline(F.array(*output_structs))
    )
    return scored.select("model", *scored.drop("model").columns)


def score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival for each unlabelled passenger with all four classifiers.

    The models are trained on all valid labelled rows. A passenger with a null or negative
    feature is returned with ``scored`` set to false.
    """
    labelled = Holdout.of(load(spark, data_dir))
    models = train_classifiers(build_valid_cases(labelled.features))
    features = labelled.statistics.encode(load(spark, data_dir, UNLABELLED_PASSENGERS))
    predictions = (
        F.when(F.col("scored"), predict_label(model.probability())).alias(kind)
        for kind, model in models.items()
    )
    return features.withColumn("scored", is_scorable()).select(
        KEY, "scored", *predictions
    )


def prediction_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = NAIVE_BAYES,
) -> DataFrame:
    """Export the id and predicted ``survived`` of each unlabelled passenger to CSV.

    The label is empty for a passenger who cannot be scored. The result is read back from the files.
    """
    scorer = Scorer.fit(load(spark, data_dir), kind)
    scored = scorer.score(load(spark, data_dir, UNLABELLED_PASSENGERS))
    predictions = scored.select(KEY, F.col("prediction").alias(LABEL))
    export_dir = f"{output_dir or make_shared_path(spark, 'export')}/predicted_survival"
    write_csv(predictions, export_dir)
    return read_csv(spark, export_dir, predictions.schema)


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    unlabelled_files: str | None = None,
) -> DataFrame:
    """Save a logistic regression with its statistics, reload it, and score a headerless upload.

    The model is saved to ``<output_dir>/model``. Passing that path as ``model_dir`` in a later run
    skips training and needs no labelled data. ``unlabelled_files`` overrides the default input.
    """
    output_dir = output_dir or make_shared_path(spark, "saved_model")
    if model_dir is None:
        model_dir = f"{output_dir}/model"
        Scorer.fit(load(spark, data_dir), LOGISTIC_REGRESSION).save(spark, model_dir)
    passengers = read_unlabelled_upload(spark, data_dir, unlabelled_files)
    return score_with_saved_model(passengers, model_dir, output_dir)


def score_with_saved_model(
    passengers: DataFrame, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a saved ``Scorer`` and publish its predictions for the scorable passengers."""
    scorer = Scorer.load(passengers.sparkSession, model_dir)
    predictions = scorer.predictions(passengers.dropna(subset=KEY))
    return publish_table(
        predictions.select(KEY, "probability", "prediction"), "predictions", output_dir
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's coefficients, odds ratios and training log loss."""
    training = Holdout.of(load(spark, data_dir)).training
    model = train(training, LOGISTIC_REGRESSION)
    train_rows, loss = training.table.agg(
        weighted_count(), log_loss(training, model)
    ).first()
    terms = {"intercept": model.intercept, **model.weights}
    rows = [(*term, train_rows, model.iterations, loss) for term in terms.items()]
    schema = "term string, coefficient double, train_rows bigint, iterations int, log_loss double"
    return create_local_dataframe(spark, rows, schema).select(
        "term",
        "coefficient",
        F.exp("coefficient").alias("odds_ratio"),
        "train_rows",
        "iterations",
        "log_loss",
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted tree's split rules, with passenger and survivor counts for each node.

    ``node_path`` is T for the root, with L appended for rows at or below a threshold, otherwise R.
    """
    (root,) = train(Holdout.of(load(spark, data_dir)).training, DECISION_TREE).trees
    rows = [
        (
            path,
            node.feature,
            node.threshold,
            node.rows,
            node.positives,
            int(node.share > 0.5),
        )
        for path, node in root.walk()
    ]
    schema = (
        "node_path string, feature string, threshold double, train_rows bigint, "
        "survivors bigint, prediction int"
    )
    return create_local_dataframe(spark, rows, schema)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their normalised impurity decrease in the random forest."""
    forest = train(Holdout.of(load(spark, data_dir)).training, RANDOM_FOREST)
    importances = forest.importances()
    features_by_tree = [
        {node.feature for _, node in tree.walk()} for tree in forest.trees
    ]
    rows = [
        (
            rank,
            feature,
            importances[feature],
            sum(feature in used for used in features_by_tree),
        )
        for rank, feature in enumerate(
            sorted(FEATURES, key=importances.get, reverse=True), start=1
        )
    ]
    schema = "importance_rank int, feature string, importance double, trees_using int"
    return create_local_dataframe(spark, rows, schema)


def predict_test_set(passengers: DataFrame, kind: str) -> DataFrame:
    """Fit on the training set and score the test set. Test labels are only passed through."""
    holdout = Holdout.of(passengers)
    scored = score(train(holdout.training, kind), holdout.test_rows)
    return scored.select(KEY, LABEL, "probability", "prediction")
