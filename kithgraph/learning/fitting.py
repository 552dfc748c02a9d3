"""Shared training helpers: feature vectors, the holdout split and logistic regression scoring."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr

# MLlib requires an iteration limit. A fit that reaches it has not converged and is rejected.
_MAX_ITERATIONS = 2_000


def fit_to_convergence(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit the estimator to its configured tolerance, raising an error if it does not converge."""
    model = estimator.fit(train_df, {estimator.maxIter: _MAX_ITERATIONS})
    summary = model.summary
    num_iterations = (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    )
    if num_iterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"{type(estimator).__name__} did not converge in {num_iterations} iterations"
        )
    return model


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into the `features` vector column that MLlib expects."""
    values = array(*[expr(feature).cast("double") for feature in features])
    return array_to_vector(values).alias("features")


def weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Convert a fitted linear model to a SQL expression, so scoring runs in whole-stage codegen."""
    terms = [
        f"{float(weight)}D * ({term})"
        for term, weight in zip(features, weights, strict=True)
    ]
    return expr(" + ".join([f"{float(intercept)}D", *terms]))


def is_held_out(modulus: int) -> Column:
    """Return whether a user's label is withheld from training so that accuracy can be measured."""
    return col("user_id") % modulus == 0


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression on materialized `examples` and return the probability of `label`.

    Returns `fallback` unless the examples contain both classes.
    """
    train_df = examples.select(
        feature_vector(features), label.cast("double").alias("label")
    )
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return fallback
    model = fit_to_convergence(LogisticRegression(regParam=1e-4, tol=1e-5), train_df)
    return 1 / (1 + exp(-weighted_sum(features, model.coefficients, model.intercept)))
