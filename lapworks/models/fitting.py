"""Fit, save and apply the prediction models.

All are generalised linear models. They converge in a few passes over the examples and, unlike
sampled tree ensembles, give the same result regardless of how the rows are partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapworks.sources.inputs import require_rows

# Every fourth round is held out from training for evaluation.
HOLDOUT_CONDITION = "pmod(round_number, 4) = 2"
COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")


def clip(expr: str, low: float, high: float) -> str:
    """Clip a SQL expression to bounds, so one outlier cannot distort a fit. Nulls are preserved."""
    return f"if({expr} < {low}, {low}, if({expr} > {high}, {high}, {expr}))"


@dataclass(frozen=True)
class LinearModel:
    """A model whose label and features are SQL expressions. Null features are imputed as 0."""

    family: str
    label: str
    features: Sequence[str]
    regularisation: float

    def fit(self, examples: DataFrame, path: str) -> None:
        """Fit on the examples outside the holdout set and save the model to a new path."""
        train_df = require_rows(
            examples.filter(f"NOT {HOLDOUT_CONDITION}"), "training examples"
        )
        labelled_df = (
            self._vectors(train_df)
            .selectExpr("features", f"double({self.label}) AS label", "1D AS weight")
            .union(self._prior(examples.sparkSession))
        )
        estimator = GeneralizedLinearRegression(
            family=self.family,
            regParam=self.regularisation,
            weightCol="weight",
            tol=1e-3,
        )
        labelled_df.persist()
        try:
            estimator.fit(labelled_df).save(path)
        finally:
            labelled_df.unpersist()

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Add the saved model's `prediction`, rounded so it does not depend on summation order."""
        scored_df = GeneralizedLinearRegressionModel.load(path).transform(
            self._vectors(examples)
        )
        return scored_df.selectExpr(
            *examples.columns, "round(prediction, 8) AS prediction"
        )

    def _prior(self, spark: SparkSession) -> DataFrame:
        """Return two low-weight pseudo-observations with neutral labels, differing in every feature.

        A constant feature, such as an unused compound, would otherwise make the normal
        equations singular and force Spark to fall back to an approximate solver.
        """
        return spark.range(0, 2, 1, 1).select(
            array_to_vector(F.expr(f"array_repeat(double(id), {len(self.features)})")),
            F.lit(0.5 if self.family == "binomial" else 0.0),
            F.lit(0.01),
        )

    def _vectors(self, examples: DataFrame) -> DataFrame:
        feature_exprs = ", ".join(
            f"coalesce(double({feature}), 0)" for feature in self.features
        )
        return examples.withColumn(
            "features", array_to_vector(F.expr(f"array({feature_exprs})"))
        )
