"""Logistic regression by Newton's method, for a single model or all cross-validation folds at once.

Each pass streams the rows through numpy on the executors, and Spark sums the partial derivative totals. A few
passes fit all folds together and nothing is cached. Fitting fold by fold in MLlib would scan the table
twice per fold, and cache a copy of it for each.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import sum_columns
from cohortlens.models.newton import TOLERANCE, Likelihood, maximise

# Regularise the intercept just enough to keep it finite, so that the mean prediction stays calibrated.
_INTERCEPT_RIDGE_SHARE = 0.01


def _make_derivative_sum_task(
    weights: np.ndarray,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that sums the log-likelihood and its derivatives for each model.

    Row ``k`` of ``weights`` is evaluated on the rows outside fold ``k``. The closure depends only on
    numpy and Arrow, so this package does not need to be installed on the executors.
    """
    num_models, num_weights = weights.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_models, 1 + num_weights + num_weights**2))
        for batch in batches:
            sign = 2 * batch["label"].to_numpy() - 1
            fold = batch["fold"].to_numpy()
            terms = np.multiply(
                batch["terms"].flatten().to_numpy().reshape(-1, num_weights).T,
                sign,
                order="C",
            )
            for model_index, margin in enumerate(weights @ terms):
                train_mask = fold != model_index
                # Work in log space to keep both class probabilities accurate when one is near zero.
                log_prob = -np.logaddexp(0, -margin)
                residual = np.exp(log_prob - margin) * train_mask
                weighted = terms * np.sqrt(residual * np.exp(log_prob))
                sums[model_index] += np.hstack(
                    [
                        log_prob @ train_mask,
                        terms @ residual,
                        (weighted @ weighted.T).ravel(),
                    ]
                )
        yield pa.record_batch(
            {"slot": np.arange(sums.size, dtype=np.int32), "total": sums.ravel()}
        )

    return sum_partition


def _compute_likelihoods(
    df: DataFrame, weights: np.ndarray, ridge: float
) -> Iterator[Likelihood]:
    """Yield each model's penalised log-likelihood at its row of ``weights``, computed in a single pass."""
    num_models, num_weights = weights.shape
    partial_sums = df.mapInArrow(
        _make_derivative_sum_task(weights), "slot int, total double"
    )
    indices, totals = partial_sums.groupBy("slot").sum("total").toArrow().columns
    sums = np.zeros((num_models, 1 + num_weights + num_weights**2))
    sums.flat[indices.to_numpy()] = totals.to_numpy()

    penalty = np.array([ridge * _INTERCEPT_RIDGE_SHARE] + [ridge] * (num_weights - 1))
    for model_weights, model_sums in zip(weights, sums):
        (log_likelihood,), gradient, cross_products = np.split(
            model_sums, [1, 1 + num_weights]
        )
        information = cross_products.reshape(num_weights, num_weights) + np.diag(
            penalty
        )
        yield Likelihood(
            value=log_likelihood - penalty @ model_weights**2 / 2,
            gradient=gradient - penalty * model_weights,
            information=information,
            magnitude=information.diagonal(),
        )


def fit_logistic(
    records: DataFrame,
    label: Column,
    features: Sequence[Column],
    folds: int | None = None,
    ridge: float = 0.0,
    tolerance: float = TOLERANCE,
) -> list[np.ndarray | None]:
    """Fit on the records with a non-null ``label`` and return one weight array per model, intercept first.

    With ``folds``, model ``k`` is trained on all records whose ``fold`` column is not ``k``. Features must
    not be null. A model is None if it has no unique finite optimum, which a positive ``ridge`` rules out.
    """
    fold = F.col("fold") if folds else F.lit(-1)
    # A single array column converts to Arrow about twice as fast as one column per feature.
    terms = F.array(F.lit(1.0), *features).alias("terms")
    training = records.filter(label.isNotNull()).select(
        label.cast("int").alias("label"), fold.alias("fold"), terms
    )
    initial_weights = np.zeros((folds or 1, 1 + len(features)))
    return maximise(
        lambda weights: _compute_likelihoods(training, weights, ridge),
        initial_weights,
        tolerance,
    )


def probability(features: Sequence[Column], weights: Sequence[Column]) -> Column:
    """Return the predicted probability as a native column expression. The first weight is the intercept."""
    margin = sum_columns(
        term * weight
        for term, weight in zip([F.lit(1.0), *features], weights, strict=True)
    )
    return (1 / (1 + F.exp(-margin))).alias("probability")
