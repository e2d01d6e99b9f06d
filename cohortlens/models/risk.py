"""Risk models for current disease and for onset within two years of the first visit."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.measures import has_disease
from cohortlens.models.features import (
    ALL_FACTORS,
    CLINICAL_FACTORS,
    FOLDS,
    encode,
    assign_fold,
)
from cohortlens.models.logistic import fit_logistic, probability
from cohortlens.operators.visits import build_disease_free_cohort
from cohortlens.runtime import create_local_df
from cohortlens.storage import materialize, scratch_folder

HORIZON_DAYS = 730

# The ridge penalty stabilises the weights on small tables and is negligible on large ones.
_FIT_PARAMS = {"ridge": 10.0, "tolerance": 0.02}
_MODEL_SCHEMA = "feature string, weight double"
_INTERCEPT = "intercept"


def cross_val_predict(
    records: DataFrame, label: Column, folds: int = FOLDS
) -> DataFrame:
    """Add an out-of-fold predicted ``probability`` to each record.

    ``records`` needs a ``fold`` column. Scoring is one scan, in which each row looks up its fold's weights.
    """
    features = list(encode(*ALL_FACTORS).values())
    weights_by_fold = fit_logistic(records, label, features, folds, **_FIT_PARAMS)
    weights = [F.get(F.lit(weight), "fold") for weight in np.transpose(weights_by_fold)]
    return records.select("*", probability(features, weights))


def disease_risk_scores(patients: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return each record's out-of-fold probability of disease, with folds grouped by subject."""
    records = patients.select(
        "*", assign_fold(F.coalesce("subject_id", "patient_id"), folds)
    )
    scored = cross_val_predict(records, has_disease(), folds)
    return scored.select("patient_id", "subject_id", "target", "fold", "probability")


def disease_onset_forecast(
    patients: DataFrame, horizon_days: int = HORIZON_DAYS, folds: int = FOLDS
) -> DataFrame:
    """Predict the probability of a diagnosis within the horizon for each subject disease-free at baseline.

    Predictions are out-of-fold and use only the first visit. ``outcome`` is the observed label:
    1 or 0, or null for a subject censored before the horizon.
    """
    days = F.col("days")
    outcome = F.when(F.col("onset") & (days <= horizon_days), 1).when(
        days >= horizon_days, 0
    )
    cohort = build_disease_free_cohort(patients, ALL_FACTORS)
    cohort = cohort.select(
        "*", outcome.alias("outcome"), assign_fold(F.col("subject_id"), folds)
    )
    with scratch_folder(patients.sparkSession, "entrants") as scratch_dir:
        scored = cross_val_predict(
            materialize(cohort, scratch_dir), F.col("outcome"), folds
        )
        return materialize(scored.select("subject_id", "outcome", "probability"))


def train_risk_model(patients: DataFrame, model_dir: str) -> None:
    """Train a disease risk model on the 13 clinical fields of all records, and save the weights."""
    features = encode(*CLINICAL_FACTORS)
    (weights,) = fit_logistic(
        patients, has_disease(), list(features.values()), **_FIT_PARAMS
    )
    model = create_local_df(
        patients.sparkSession, zip([_INTERCEPT, *features], weights), _MODEL_SCHEMA
    )
    model.coalesce(1).write.mode("overwrite").json(model_dir)


def load_risk_model(spark: SparkSession, model_dir: str) -> dict[str, float]:
    """Load a saved model as a mapping from feature name to weight."""
    return dict(
        spark.read.schema(_MODEL_SCHEMA).json(model_dir, mode="FAILFAST").collect()
    )


def score_records(records: DataFrame, model: Mapping[str, float]) -> DataFrame:
    """Add a saved model's predicted ``probability`` to each typed record. Supports streaming DataFrames."""
    features = encode(*CLINICAL_FACTORS)
    names = [_INTERCEPT, *features]
    if set(model) != set(names):
        raise ValueError(
            f"the model does not match the features: {sorted(set(model) ^ set(names))}"
        )
    return records.select(
        "*",
        probability(list(features.values()), [F.lit(model[name]) for name in names]),
    )
