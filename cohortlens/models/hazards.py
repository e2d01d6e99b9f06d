"""Cox proportional hazards model, using the Breslow method for tied event times.

A day's risk set contains all subjects followed for at least that long, so risk set sums are cumulative sums of
daily aggregates. Spark computes the daily aggregates without materialising any risk set, and the data collected
to the driver scales with the number of follow-up days, not the number of subjects.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import sum_columns
from cohortlens.models.newton import Likelihood, maximise


def _collect_daily_sums(subjects_df: DataFrame, sums: Column) -> np.ndarray:
    """Collect one row of sums per follow-up day, in descending day order."""
    table = (
        subjects_df.groupBy("days")
        .agg(sums.alias("sums"))
        .toArrow()
        .sort_by([("days", "descending")])
    )
    return (
        table["sums"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    )


def _to_symmetric_matrices(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    """Expand each row of packed upper-triangular values into a symmetric matrix."""
    rows, columns = np.triu_indices(size)
    matrices = np.empty((len(upper_triangles), size, size))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    return matrices


def fit_hazards(subjects_df: DataFrame, features: Sequence[str]) -> np.ndarray | None:
    """Return the coefficients that maximise the partial likelihood, or None if there is no unique finite maximum.

    ``subjects_df`` must be non-empty and contain the features, the follow-up time ``days`` and the event
    indicator ``onset``.
    """
    terms = list(map(F.col, features))
    augmented_terms = [F.lit(1.0), *terms]
    onset_sums = _collect_daily_sums(
        subjects_df,
        F.array(
            *(F.sum(F.col("onset").cast("int") * term) for term in augmented_terms)
        ),
    )
    has_onset = onset_sums[:, 0] > 0
    onset_counts = onset_sums[has_onset, 0]
    onset_term_sums = onset_sums[:, 1:].sum(axis=0)
    hazard = F.col("hazard")
    products = F.array(
        *(
            F.sum(hazard * a * b)
            for a, b in combinations_with_replacement(augmented_terms, 2)
        )
    )

    def evaluate_likelihood(coefficients: np.ndarray) -> Likelihood:
        predictor = sum_columns(
            term * coefficient
            for term, coefficient in zip(terms, coefficients.tolist())
        )
        daily_sums = _collect_daily_sums(
            subjects_df.withColumn("hazard", F.exp(predictor)), products
        )
        # An oversized Newton step can overflow here; the optimiser recovers by halving the step.
        with np.errstate(all="ignore"):
            risk_set_sums = _to_symmetric_matrices(
                daily_sums.cumsum(axis=0)[has_onset], len(augmented_terms)
            )
            total_hazard = risk_set_sums[:, 0, 0]
            means = risk_set_sums[:, 0, 1:] / total_hazard[:, None]
            second_moments = np.einsum(
                "d,dij->ij", onset_counts / total_hazard, risk_set_sums[:, 1:, 1:]
            )
            return Likelihood(
                value=onset_term_sums @ coefficients
                - onset_counts @ np.log(total_hazard),
                gradient=onset_term_sums - onset_counts @ means,
                information=second_moments
                - np.einsum("d,di,dj->ij", onset_counts, means, means),
                magnitude=second_moments.diagonal(),
            )

    (best_coefficients,) = maximise(
        lambda candidates: map(evaluate_likelihood, candidates), [np.zeros(len(terms))]
    )
    return best_coefficients
