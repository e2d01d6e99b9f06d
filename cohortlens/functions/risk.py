"""Risk classification rules.

Risk thresholds are *exclusive*, while the lower bounds of the clinical categories are *inclusive*. A record
with cholesterol 240 and blood pressure 140 is in the highest category for both, but is only medium risk.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.columns import ColumnOrName, as_column, first_matching_label

HIGH_RISK, MEDIUM_RISK, LOW_RISK = RISK_LEVELS = (
    "High Risk",
    "Medium Risk",
    "Low Risk",
)

# Exclusive upper bounds for healthy readings.
HEALTHY_LIMITS = {"cholesterol": 200, "resting_bp": 120, "bmi": 25}


def has_high_cholesterol_and_bp(
    cholesterol: ColumnOrName = "cholesterol", resting_bp: ColumnOrName = "resting_bp"
) -> Column:
    return (as_column(cholesterol) > 240) & (as_column(resting_bp) > 140)


def has_elevated_cholesterol_or_bp(
    cholesterol: ColumnOrName = "cholesterol", resting_bp: ColumnOrName = "resting_bp"
) -> Column:
    return (as_column(cholesterol) > 200) | (as_column(resting_bp) > 120)


def risk_level(
    cholesterol: ColumnOrName = "cholesterol", resting_bp: ColumnOrName = "resting_bp"
) -> Column:
    """Classify risk as high if both readings are high, medium if either is elevated, and low otherwise.

    A null reading counts as neither high nor elevated.
    """
    conditions = {
        HIGH_RISK: has_high_cholesterol_and_bp(cholesterol, resting_bp),
        MEDIUM_RISK: has_elevated_cholesterol_or_bp(cholesterol, resting_bp),
    }
    return first_matching_label(conditions, LOW_RISK).alias("risk_level")


def on_high_risk_list() -> Column:
    """Return the predicate shared by the high-risk list, its KPI and the alerts."""
    return has_high_cholesterol_and_bp() & (F.col("age") > 50)


def risk_factors() -> dict[str, Column]:
    """Return a boolean expression for each of the eight risk factors. Null inputs evaluate to null."""
    return {
        "age_over_50": F.col("age") > 50,
        "exercise_angina": F.col("exercise_induced_angina") == 1,
        "high_bp": F.col("resting_bp") > 140,
        "high_cholesterol": F.col("cholesterol") > 240,
        "high_sugar": F.col("fasting_blood_sugar") == 1,
        "male": F.col("gender") == "Male",
        "obese": F.col("bmi") >= 30,
        "smoker": F.col("smoker") == 1,
    }
