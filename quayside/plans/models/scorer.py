"""A classifier bundled with the statistics used to encode its features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.learning.models import Classifier, model_from_dict, model_to_dict, score
from quayside.learning.training import train
from quayside.operators.reshape import filter_without_pushdown
from quayside.plans.features.encoding import FeatureStatistics, is_scorable
from quayside.plans.holdout import build_valid_cases
from quayside.sources.storage import load_document, save_document


@dataclass(frozen=True)
class Scorer:
    """The model and feature statistics needed to score raw passengers without the training data."""

    statistics: FeatureStatistics
    model: Classifier

    @classmethod
    def fit(cls, passengers: DataFrame, kind: str) -> Scorer:
        """Fit the feature statistics on all ``passengers`` and train the model on the valid rows."""
        statistics = FeatureStatistics.fit(passengers)
        return cls(
            statistics, train(build_valid_cases(statistics.encode(passengers)), kind)
        )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Scorer:
        """Deserialise a scorer from the output of ``to_document``."""
        statistics = FeatureStatistics.from_document(document["statistics"])
        return cls(statistics, model_from_dict(document["model"]))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scorer:
        """Load a scorer written by ``save``."""
        return cls.from_document(load_document(spark, model_dir))

    def to_document(self) -> dict[str, Any]:
        """Return the statistics and the model as a JSON-serialisable dict."""
        return {
            "statistics": asdict(self.statistics),
            "model": model_to_dict(self.model),
        }

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scorer as a single JSON document in a new directory."""
        save_document(spark, self.to_document(), model_dir)

    def score(self, passengers: DataFrame) -> DataFrame:
        """Encode raw passengers as features and add ``scored``, ``probability`` and ``prediction``.

        A passenger with a null or negative feature is not scored, and has null for both outputs.
        """
        features = self.statistics.encode(passengers).withColumn(
            "scored", is_scorable()
        )
        return score(self.model, features, eligible=features["scored"])

    def predictions(self, passengers: DataFrame) -> DataFrame:
        """Return the features, ``probability`` and ``prediction`` for scorable passengers only."""
        return score(
            self.model,
            filter_without_pushdown(self.statistics.encode(passengers), is_scorable()),
        )
