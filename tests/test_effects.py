"""Effect estimates against brute-force likelihoods and planted effects."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.models import effects, treatment
from cohortlens.runtime import create_local_df
from cohortlens.schema import TREATMENTS
from cohortlens.sources.tables import read_patients
from tests.rows import column, make_patients_df

START_DATE = date(2020, 1, 1)


def build_design_matrix(records: pd.DataFrame, terms) -> pd.DataFrame:
    complete = records[records.cholesterol > 0].dropna(
        subset=[term for term in terms if term != "male"]
    )
    return complete.assign(male=complete.gender == "Male", smoker=complete.smoker == 1)[
        list(terms)
    ].astype(float)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_odds_ratios_solve_likelihood_equations(spark, request, tables):
    records = read_patients(spark, request.getfixturevalue(tables))
    fit = (
        effects.adjusted_odds_ratios(records.repartition(3))
        .toPandas()
        .set_index("term")
    )
    records_pdf = records.toPandas()
    x = build_design_matrix(records_pdf, effects.ODDS_TERMS).assign(intercept=1.0)[
        fit.index
    ]
    residuals = (records_pdf.target[x.index] == 1) - 1 / (
        1 + np.exp(-x @ fit.coefficient)
    )
    assert (residuals @ x / x.abs().sum()).abs().max() < 1e-9
    assert set(fit.record_count) == {len(x)}
    assert np.allclose(fit.odds_ratio[1:], np.exp(fit.coefficient[1:])) and np.isnan(
        fit.odds_ratio.intercept
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"target": "int(age > 50)"},
        {"target": "if(smoker = 1, 1, target)"},
        {"target": "0"},
        {"smoker": "1"},
        {"resting_bp": "2 * age + cholesterol"},
    ],
    ids=["separated", "partly separated", "one outcome", "constant", "collinear"],
)
def test_odds_ratios_are_null_without_unique_finite_fit(spark, small_tables, changes):
    records = read_patients(spark, small_tables).withColumns(
        {k: F.expr(v) for k, v in changes.items()}
    )
    fit = effects.adjusted_odds_ratios(records)
    assert column(fit, "coefficient") == column(fit, "odds_ratio") == [None] * 7


def reference_follow_up(records: pd.DataFrame) -> pd.DataFrame:
    subjects = []
    visits = records.dropna(subset=["subject_id", "observed_on"]).sort_values(
        ["observed_on", "patient_id"]
    )
    for _, history in visits.groupby("subject_id"):
        baseline = history.iloc[0]
        onsets = history[history.target == 1]
        end = onsets.iloc[0] if len(onsets) else history.iloc[-1]
        if baseline.target == 0:
            subjects.append(
                {
                    **baseline,
                    "onset": len(onsets) > 0,
                    "days": (end.observed_on - baseline.observed_on).days,
                }
            )
    return pd.DataFrame(subjects)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_hazard_ratios_solve_partial_likelihood_equations(spark, request, tables):
    records = read_patients(spark, request.getfixturevalue(tables))
    fit = effects.onset_hazard_ratios(records).toPandas().set_index("term")
    subjects = reference_follow_up(records.toPandas())
    x = build_design_matrix(subjects, fit.index)
    subjects = subjects.loc[x.index]
    hazard = np.exp(x @ np.log(fit.hazard_ratio))
    score = 0
    for subject_idx in subjects.index[subjects.onset]:
        at_risk = subjects.days >= subjects.days[subject_idx]
        score += (
            x.loc[subject_idx] - hazard[at_risk] @ x[at_risk] / hazard[at_risk].sum()
        )
    assert (score / x.abs().sum()).abs().max() < 1e-7
    assert set(zip(fit.subject_count, fit.onset_count)) == {
        (len(subjects), subjects.onset.sum())
    }


@pytest.mark.parametrize(
    "falls_ill",
    [lambda subject: 0, lambda subject: subject["smoker"]],
    ids=["nobody", "smokers"],
)
def test_hazard_ratios_are_null_without_unique_finite_fit(spark, falls_ill):
    rng, records = random.Random(2), []
    for subject_id in range(60):
        baseline = {
            name: rng.randint(40, 200) for name in ("age", "cholesterol", "resting_bp")
        }
        baseline |= {
            "subject_id": subject_id,
            "smoker": rng.randint(0, 1),
            "gender": rng.choice(["Male", "Female"]),
        }
        follow_up = {
            "observed_on": START_DATE + timedelta(rng.randint(1, 30)),
            "target": falls_ill(baseline),
        }
        records += [baseline, baseline | follow_up]
    assert (
        column(
            effects.onset_hazard_ratios(make_patients_df(spark, *records)),
            "hazard_ratio",
        )
        == [None] * 5
    )


def test_recovers_simulated_effect_despite_confounding(spark):
    """The treatment lowers blood pressure by 10, but mostly goes to the old, whose pressure rises by 20."""
    rng, records, treatment_rows = random.Random(3), [], []
    for subject_id in range(1500):
        is_older = rng.random() < 0.5
        is_treated = rng.random() < (0.7 if is_older else 0.1)
        baseline = {"subject_id": subject_id, "age": 70 if is_older else 30}
        follow_up_bp = 130 + 20 * is_older - 10 * is_treated + round(rng.gauss(0, 5))
        records += [
            baseline,
            baseline
            | {"observed_on": START_DATE + timedelta(500), "resting_bp": follow_up_bp},
        ]
        records.append(baseline | {"observed_on": START_DATE + timedelta(200)})
        treatment_rows += [
            (subject_id, name, START_DATE + timedelta(30) if is_treated else None)
            for name in ("Madeupol", " MADEUPOL")
        ]
    treatments_df = create_local_df(spark, treatment_rows, TREATMENTS.toDDL())
    estimates = {
        row.outcome: row
        for row in treatment.treatment_effectiveness(
            make_patients_df(spark, *records), treatments_df
        ).collect()
    }
    assert estimates["bp_change"].effect == pytest.approx(-10, abs=1)
    assert estimates["bp_change"].std_error == pytest.approx(0.36, abs=0.05)
    assert (
        estimates["bp_change"].treated_count + estimates["bp_change"].control_count
        == 1500
    )
    assert (
        estimates["cholesterol_change"].effect == estimates["new_diagnosis"].effect == 0
    )


@pytest.mark.parametrize(
    "mean_days_if_stopped", [900, 2700], ids=["no effect", "planted effect"]
)
def test_irregular_visits_do_not_bias_diagnosis_effect(spark, mean_days_if_stopped):
    """All subjects visit on days 0 and 730, and 30% on day 330. Independently, 30% quit smoking just before day 330."""
    rng, records = random.Random(4), []
    for subject_id in range(20_000):
        quits_smoking = rng.random() < 0.3
        onset_day = rng.expovariate(1 / 900)
        if quits_smoking and onset_day > 330:
            onset_day = 330 + rng.expovariate(1 / mean_days_if_stopped)
        for day in (0, 330, 730) if rng.random() < 0.3 else (0, 730):
            state = {
                "smoker": int(not (quits_smoking and day)),
                "target": int(onset_day < day),
            }
            records.append(
                {
                    "subject_id": subject_id,
                    "observed_on": START_DATE + timedelta(day),
                    **state,
                }
            )
    estimate = (
        treatment.smoking_cessation_effects(make_patients_df(spark, *records))
        .where("outcome = 'new_diagnosis'")
        .first()
    )
    true_effect = np.exp(-400 / 900) - np.exp(-400 / mean_days_if_stopped)
    assert abs(estimate.effect - true_effect) < 3 * estimate.std_error < 0.06
    assert estimate.unclassified_count == pytest.approx(14_000, rel=0.02)


def test_cohort_assignment_uses_only_visits_up_to_landmark(spark):
    def make_history(subject_id, *visits, age=55):
        subject = {"subject_id": subject_id, "age": age, "bmi": Decimal("0.0")}
        return [
            subject
            | {"observed_on": START_DATE + timedelta(d), "smoker": s, "target": t}
            for d, s, t in visits
        ]

    records = make_patients_df(
        spark,
        *make_history(1, (0, 1, 0), (365, 0, 0), (400, 0, 0)),
        *make_history(2, (0, 1, 0), (300, 1, 0), (366, 0, 0), (400, 0, 1)),
        *make_history(3, (0, 1, 0), (100, 1, 1), (300, 1, 1), (400, 1, 1)),
        *make_history(4, (0, 1, 0), (300, 0, 0)),
        *make_history(5, (0, 0, 0), (300, 0, 0), (400, 0, 0)),
        *make_history(6, (0, 1, 0), (300, 0, 0), (400, 0, 0), age=20),
        *make_history(7, (0, 1, 0), (0, 1, 0), (366, 1, 1)),
        *make_history(8, (0, 1, 0), (10, 1, 0), (400, 1, 0)),
    )
    summary_col = F.struct(
        "treated_count",
        "control_count",
        "unmatched_count",
        "unclassified_count",
        "effect",
    )
    result_df = treatment.smoking_cessation_effects(records).select(
        "outcome", summary_col
    )
    expected_measurements = dict.fromkeys(
        ["bp_change", "cholesterol_change"], (1, 2, 1, 1, 0)
    )
    assert dict(result_df.collect()) == expected_measurements | {
        "new_diagnosis": (1, 1, 1, 1, -1)
    }
