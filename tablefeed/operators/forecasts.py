"""Predict a write attempt's duration and failure probability from features available when it starts.

Both models add a per-host effect to a global regression on the attempt's input. Attempts are aggregated
into weighted bins in one pass, so the cost of fitting is independent of the number of attempts. Host
effects are kept in a DataFrame and joined, so they scale to any number of hosts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.times import micros_between
from tablefeed.plans import lookup, materialize, materialize_counting
from tablefeed.tables import ATTEMPT_COLUMNS

# Knots of the piecewise linear duration model, in log input size.
SIZE_KNOTS = (1, 2, 3, 5)
CELLS_PER_UNIT = 8
RIDGE_PENALTY = 1e-4

# Prior strength, in attempts: hosts with fewer attempts are shrunk strongly toward the global model.
DURATION_HOST_PRIOR = 1
FAILURE_HOST_PRIOR = 20

DEFAULT_DURATION_MS = 1000
LOG_LIMIT = 30


@dataclass(frozen=True)
class AttemptModel:
    """A linear model over named features, plus a host_effect for each host_name seen in training."""

    intercept: float
    weights: Mapping[str, float]
    host_effects: DataFrame

    def score(self, attempts: DataFrame) -> DataFrame:
        """Return one score per attempt, clipped so that its exponential is finite."""
        features = attempts.select(
            *ATTEMPT_COLUMNS, "host_name", *_feature_columns(self.weights)
        ).distinct()
        score = _linear_predictor(self.intercept, self.weights) + F.coalesce(
            "host_effect", F.lit(0)
        )
        clipped_score = F.greatest(F.least(score, F.lit(LOG_LIMIT)), F.lit(-LOG_LIMIT))
        return lookup(features, self.host_effects, ["host_name"], "left").select(
            *ATTEMPT_COLUMNS, clipped_score.alias("score")
        )


def fit_duration(attempts: DataFrame) -> AttemptModel:
    """Fit a model of log duration, in milliseconds, on committed attempts."""
    duration_ms = micros_between("started_at", "ended_at") / 1000
    feature_names = [
        "size",
        *[f"size_over_{knot}" for knot in SIZE_KNOTS],
        "width",
        "width_unknown",
    ]
    committed_attempts = attempts.filter(
        (F.col("outcome") == "committed") & (duration_ms > 0)
    )
    bins, (bin_count,) = materialize_counting(
        _aggregate_training_data(committed_attempts, F.log(duration_ms), feature_names),
        F.lit(True),
    )
    intercept, weights = (
        _fit_global_model(bins, feature_names, "gaussian")
        if bin_count
        else (math.log(DEFAULT_DURATION_MS), {})
    )
    residual = F.sum("total") - F.sum(
        F.col("attempts") * _linear_predictor(intercept, weights)
    )
    return _fit_host_effects(
        intercept, weights, bins, residual / (F.sum("attempts") + DURATION_HOST_PRIOR)
    )


def fit_failure(attempts: DataFrame) -> AttemptModel:
    """Fit a model of the log-odds that an attempt aborts or is lost."""
    feature_names = ["size", "is_empty", "retries"]
    failure_label = (~F.col("outcome").eqNullSafe("committed")).cast("double")
    bins, (failure_bin_count, success_bin_count) = materialize_counting(
        _aggregate_training_data(attempts, failure_label, feature_names),
        F.col("total") > 0,
        F.col("total") < F.col("attempts"),
    )
    if failure_bin_count and success_bin_count:
        intercept, weights = _fit_global_model(bins, feature_names, "binomial")
    else:
        failure_count, attempt_count = (
            bins.agg(F.sum("total"), F.sum("attempts")).fillna(0).first()
        )
        intercept = math.log(
            (failure_count + 0.5) / (attempt_count - failure_count + 0.5)
        )
        weights = {}
    expected_rate = F.sum(
        F.col("attempts") * _sigmoid(_linear_predictor(intercept, weights))
    ) / F.sum("attempts")
    smoothed_rate = (F.sum("total") + FAILURE_HOST_PRIOR * expected_rate) / (
        F.sum("attempts") + FAILURE_HOST_PRIOR
    )
    return _fit_host_effects(
        intercept, weights, bins, _logit(smoothed_rate) - _logit(expected_rate)
    )


def predict_duration(model: AttemptModel, attempts: DataFrame) -> DataFrame:
    """Return predicted_ms for each attempt, using a model from ``fit_duration``."""
    return model.score(attempts).select(
        *ATTEMPT_COLUMNS, F.exp("score").alias("predicted_ms")
    )


def predict_failure(model: AttemptModel, attempts: DataFrame) -> DataFrame:
    """Return fail_probability for each attempt, using a model from ``fit_failure``."""
    return model.score(attempts).select(
        *ATTEMPT_COLUMNS, _sigmoid(F.col("score")).alias("fail_probability")
    )


def _feature_columns(feature_names: Iterable[str]) -> list[Column]:
    """Build the named features, log-scaling and binning numeric ones. All are available when an attempt starts."""

    def bin_log_scale(value: Column) -> Column:
        return (
            F.rint(F.log1p(F.greatest(value, F.lit(0))) * CELLS_PER_UNIT)
            / CELLS_PER_UNIT
        )

    input_rows = F.col("input_rows")
    features = {
        "size": bin_log_scale(input_rows),
        **{
            f"size_over_{knot}": F.greatest(bin_log_scale(input_rows) - knot, F.lit(0))
            for knot in SIZE_KNOTS
        },
        "is_empty": (input_rows <= 0).cast("double"),
        "width": bin_log_scale(F.col("input_bytes") / F.greatest(input_rows, F.lit(1))),
        "width_unknown": F.col("input_bytes").isNull().cast("double"),
        "retries": bin_log_scale(F.col("attempt_number")),
    }
    return [features[name].alias(name) for name in feature_names]


def _aggregate_training_data(
    attempts: DataFrame, label: Column, feature_names: list[str]
) -> DataFrame:
    """Return the attempt count and label sum per host and feature combination."""
    samples = attempts.select(
        *ATTEMPT_COLUMNS,
        "host_name",
        label.alias("label"),
        *_feature_columns(feature_names),
    ).distinct()
    return samples.groupBy("host_name", *feature_names).agg(
        F.count("*").alias("attempts"), F.sum("label").alias("total")
    )


def _fit_global_model(
    bins: DataFrame, feature_names: list[str], family: str
) -> tuple[float, dict[str, float]]:
    """Fit a weighted GLM pooled across hosts. Coarse log-scale binning keeps the training set small."""
    weight = F.sum("attempts")
    pooled = bins.groupBy(*feature_names).agg(
        (F.sum("total") / weight).alias("label"), weight.alias("weight")
    )
    training = materialize(pooled).withColumn(
        "features", array_to_vector(F.array(*feature_names))
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(training)
    return model.intercept, dict(
        zip(feature_names, model.coefficients.toArray().tolist())
    )


def _fit_host_effects(
    intercept: float, weights: Mapping[str, float], bins: DataFrame, effect: Column
) -> AttemptModel:
    host_effects = (
        bins.filter(F.col("host_name").isNotNull())
        .groupBy("host_name")
        .agg(effect.alias("host_effect"))
    )
    return AttemptModel(intercept, weights, materialize(host_effects))


def _linear_predictor(intercept: float, weights: Mapping[str, float]) -> Column:
    return sum(
        (F.col(name) * weight for name, weight in weights.items()), F.lit(intercept)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
