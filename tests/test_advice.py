from datetime import date
from decimal import Decimal

import pytest

from cohortlens.operators.advice import lifestyle_recommendations
from cohortlens.sources.tables import read_patients
from tests.rows import make_patients_df

HEALTHY_MEASUREMENTS = {"cholesterol": 170, "resting_bp": 110, "bmi": Decimal("22.0")}


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([{}], [("general", "healthy")]),
        ([{"cholesterol": 0}], [("cholesterol", "unmeasured")]),
        ([{"cholesterol": 240}, {"cholesterol": 0}], [("cholesterol", "high")]),
        (
            [{"cholesterol": 260}, {"cholesterol": 230}],
            [("cholesterol", "raised_but_falling")],
        ),
        ([{"cholesterol": 220}, {}], [("cholesterol", "recovered")]),
        ([{}, {"cholesterol": 195}], [("cholesterol", "nearing_limit")]),
        ([{"smoker": 1}, {"smoker": 0}, {"smoker": None}], [("smoking", "quit")]),
        (
            [{"smoker": 1, "observed_on": date(2021, 1, 1)}, {}],
            [("smoking", "smoking")],
        ),
        ([{"resting_bp": 125, "observed_on": None}], [("blood pressure", "raised")]),
        (
            [{}, {"bmi": Decimal("26.0"), "resting_bp": 150, "smoker": 1}],
            [
                ("smoking", "smoking"),
                ("blood pressure", "high_and_rising"),
                ("weight", "raised_and_rising"),
            ],
        ),
    ],
)
def test_advice_reflects_measurements_smoking_and_trends(spark, history, expected):
    advice = lifestyle_recommendations(
        make_patients_df(spark, *(HEALTHY_MEASUREMENTS | visit for visit in history))
    )
    assert advice.orderBy("priority").select("topic", "finding").collect() == expected


def test_advice_includes_supporting_measurements(spark):
    records = make_patients_df(
        spark, HEALTHY_MEASUREMENTS, HEALTHY_MEASUREMENTS | {"resting_bp": 150}
    )
    (row,) = lifestyle_recommendations(records).collect()
    assert (row.reading, row.change) == (150, 40)
    assert "blood pressure is high" in row.advice and "salt" in row.advice


def test_every_subject_gets_advice_with_consecutive_priorities_from_one(
    spark, any_tables
):
    records = read_patients(spark, any_tables)
    advice = lifestyle_recommendations(records).toPandas()
    assert set(advice.subject_id) == {
        row.subject_id for row in records.select("subject_id").dropna().collect()
    }
    assert advice[["topic", "finding", "advice"]].notna().all(axis=None)
    assert all(
        sorted(ranks) == [*range(1, len(ranks) + 1)]
        for _, ranks in advice.groupby("subject_id").priority
    )
