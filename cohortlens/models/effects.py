"""Estimate the effect of each risk factor, adjusted for the other covariates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.measures import has_disease
from cohortlens.models.hazards import fit_hazards
from cohortlens.models.logistic import fit_logistic
from cohortlens.models.scaling import Scaling
from cohortlens.operators.visits import build_disease_free_cohort
from cohortlens.runtime import cached, create_local_df

ODDS_TERMS = ("age", "cholesterol", "resting_bp", "bmi", "male", "smoker")
HAZARD_TERMS = ("age", "cholesterol", "resting_bp", "male", "smoker")


def _select_complete_cases(
    df: DataFrame, terms: tuple[str, ...], *outcome_columns: str
) -> DataFrame:
    """Select the outcome columns and model terms, keeping rows with no nulls and a measured cholesterol."""
    indicators = {"male": F.col("gender") == "Male", "smoker": F.col("smoker") == 1}
    columns = [
        indicators[term].cast("int").alias(term) if term in indicators else term
        for term in terms
    ]
    return (
        df.filter(F.col("cholesterol") > 0).select(*outcome_columns, *columns).dropna()
    )


def _exp(coefficient: float | None) -> float | None:
    return None if coefficient is None else float(np.exp(coefficient))


def adjusted_odds_ratios(patients: DataFrame) -> DataFrame:
    """Fit an unpenalised logistic regression of disease on age, readings, gender and smoking.

    Coefficients are in the original feature units. All are null if there is no unique, finite optimum.
    """
    complete_df = _select_complete_cases(patients, ODDS_TERMS, "target")
    scaling = Scaling.of(complete_df, ODDS_TERMS)
    scaled_coefs = (
        fit_logistic(complete_df, has_disease(), scaling.standardised())[0]
        if scaling.all_vary
        else None
    )
    coefs, intercept = {}, None
    if scaled_coefs is not None:
        coefs = scaling.in_stored_units(scaled_coefs[1:])
        intercept = float(scaled_coefs[0]) - sum(
            coefs[term] * scaling.means[term] for term in ODDS_TERMS
        )
    rows = [("intercept", intercept, None, scaling.count)]
    rows += [
        (term, coefs.get(term), _exp(coefs.get(term)), scaling.count)
        for term in ODDS_TERMS
    ]
    schema = "term string, coefficient double, odds_ratio double, record_count bigint"
    return create_local_df(patients.sparkSession, rows, schema)


def onset_hazard_ratios(patients: DataFrame) -> DataFrame:
    """Fit a Cox proportional hazards model of time to diagnosis, using covariates from the first visit.

    Hazard ratios are per original feature unit. All are null if there is no unique, finite optimum.
    """
    cohort_df = build_disease_free_cohort(
        patients, ["age", "gender", "cholesterol", "resting_bp", "smoker"]
    )
    with cached(
        _select_complete_cases(cohort_df, HAZARD_TERMS, "days", "onset")
    ) as subjects_df:
        scaling = Scaling.of(subjects_df, HAZARD_TERMS)
        onset_count = subjects_df.filter("onset").count()
        standardised_df = subjects_df.select("days", "onset", *scaling.standardised())
        scaled_coefs = (
            fit_hazards(standardised_df, HAZARD_TERMS) if scaling.all_vary else None
        )
    coefs = {} if scaled_coefs is None else scaling.in_stored_units(scaled_coefs)
    rows = [
        (term, _exp(coefs.get(term)), scaling.count, onset_count)
        for term in HAZARD_TERMS
    ]
    schema = (
        "term string, hazard_ratio double, subject_count bigint, onset_count bigint"
    )
    return create_local_df(patients.sparkSession, rows, schema)
