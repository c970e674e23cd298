"""A random forest for weighted rows, trained with Spark ML's tree learner."""

from __future__ import annotations

import json
import math
from functools import partial
from itertools import accumulate, count, takewhile
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.learning.cases import WEIGHT_COLUMN
from quayside.session import run_concurrently
from quayside.sources.storage import materialize

# Largest mean for which Poisson sampling uses a CDF lookup table.
_MAX_TABULATED_MEAN = 50


class WeightedRandomForest(Estimator):
    """Fits each tree on a bootstrap sample of the source rows of a weighted dataset.

    Spark's built-in bootstrap samples each input row Poisson(1) times, which on weighted data would
    keep or drop all duplicates of a row together. Sampling a row of weight n Poisson(n) times has
    the same distribution as sampling its source rows individually, so the counts are drawn here and
    passed to each tree as weights. They depend only on the seed and the weighted row, never on
    partitioning or retries.

    The fitted model holds one single-tree forest per tree, each with its own output columns.
    """

    def __init__(self, seed: int, numTrees: int = 20, **tree_params: Any) -> None:
        super().__init__()
        self.seed = seed
        self.tree_count = numTrees
        self.tree_params = {"featureSubsetStrategy": "sqrt", **tree_params}

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        row_seed = F.xxhash64("features", "label", F.lit(self.seed))
        tree_ids = F.sequence(F.lit(1), F.lit(self.tree_count))
        seeds = F.zip_with(
            F.array_repeat(row_seed, self.tree_count),
            tree_ids,
            lambda a, b: F.xxhash64(a, b),
        )
        sample_counts = F.transform(
            seeds, lambda seed: sample_poisson(seed, F.col(WEIGHT_COLUMN))
        )
        bootstrap_df = materialize(
            dataset.groupBy("features", "label")
            .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
            .select("features", "label", sample_counts.alias("draws"))
        )
        fit_tasks = (
            partial(self._grow, bootstrap_df, index) for index in range(self.tree_count)
        )
        return PipelineModel(run_concurrently(dataset.sparkSession, fit_tasks))

    def _grow(
        self, bootstrap_df: DataFrame, tree_index: int
    ) -> RandomForestClassificationModel:
        estimator = RandomForestClassifier(
            numTrees=1,
            bootstrap=False,
            weightCol=WEIGHT_COLUMN,
            rawPredictionCol=f"counts_{tree_index}",
            probabilityCol=f"probability_{tree_index}",
            predictionCol=f"prediction_{tree_index}",
            seed=self.seed * self.tree_count + tree_index,
            **self.tree_params,
        )
        return estimator.fit(
            bootstrap_df.withColumn(WEIGHT_COLUMN, F.col("draws")[tree_index])
        )


def sample_poisson(seed: Column, mean: Column) -> Column:
    """Draw a Poisson sample for a positive integer ``mean``, given a random 64-bit ``seed``.

    The result is deterministic for a given seed. Large means use a skew-corrected normal
    approximation whose probabilities are accurate to within 0.001.
    """

    def to_uniform(bits: Column) -> Column:
        return (F.shiftrightunsigned(bits, 12) + 0.5) / 2**52

    uniform = to_uniform(seed)
    angle = 2 * math.pi * to_uniform(F.xxhash64(seed))
    # Send the table to the JVM as JSON in a single call. Catalyst then constant-folds it.
    cdf_json = json.dumps([_poisson_cdf(n) for n in range(_MAX_TABULATED_MEAN + 1)])
    cdf = F.from_json(F.lit(cdf_json), "array<array<double>>")[mean.cast("int")]
    exact_sample = F.size(
        F.filter(cdf, lambda cumulative_prob: cumulative_prob < uniform)
    )
    normal = F.sqrt(-2 * F.log(uniform)) * F.cos(angle)
    approx_sample = F.floor(
        mean + F.sqrt(mean) * normal + (normal * normal - 1) / 6 + 0.5
    )
    return F.when(mean <= _MAX_TABULATED_MEAN, exact_sample).otherwise(approx_sample)


def _poisson_cdf(mean: int) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ..., stopping once it is within 1e-12 of 1."""
    pmf = (math.exp(-mean) * mean**k / math.factorial(k) for k in count())
    return list(
        takewhile(lambda cumulative_prob: cumulative_prob < 1 - 1e-12, accumulate(pmf))
    )
