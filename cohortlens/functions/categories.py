"""Clinical category expressions, each aliased to its default output column name.

A null input falls through to the last category, so labels are never null.
"""

from pyspark.sql import Column

from cohortlens.functions.columns import ColumnOrName, as_column, first_matching_label
from cohortlens.functions.measures import bin_start

AGE_GROUPS = ("Under 40", "40-50", "51-60", "Over 60")
CHOLESTEROL_BANDS = ("Normal", "Borderline High", "High")


def age_group(age: ColumnOrName = "age") -> Column:
    """Bucket age into the four groups used by the analyses and extracts."""
    age = as_column(age)
    conditions = dict(zip(AGE_GROUPS, (age < 40, age <= 50, age <= 60)))
    return first_matching_label(conditions, AGE_GROUPS[-1]).alias("age_group")


def age_decade(age: ColumnOrName = "age") -> Column:
    """Round age down to a multiple of ten, preserving nulls."""
    return bin_start(age, 10).alias("age_decade")


def age_category(age: ColumnOrName = "age") -> Column:
    """Bucket age into the three categories used by the dashboard."""
    age = as_column(age)
    return first_matching_label(
        {"Young": age < 40, "Middle-aged": age <= 60}, "Senior"
    ).alias("age_category")


def chest_pain_category(
    code: ColumnOrName = "chest_pain_type", base: int = 0
) -> Column:
    """Map a chest pain code to its label. Pass ``base=1`` for sources with 1-based codes."""
    code = as_column(code)
    conditions = {
        "Typical Angina": code == base,
        "Atypical Angina": code == base + 1,
        "Non-anginal Pain": code == base + 2,
    }
    return first_matching_label(conditions, "Asymptomatic").alias("chest_pain_category")


def cholesterol_category(cholesterol: ColumnOrName = "cholesterol") -> Column:
    """Categorize an integer cholesterol reading in mg/dl."""
    cholesterol = as_column(cholesterol)
    conditions = dict(zip(CHOLESTEROL_BANDS, (cholesterol < 200, cholesterol <= 239)))
    return first_matching_label(conditions, CHOLESTEROL_BANDS[-1]).alias(
        "cholesterol_category"
    )


def cholesterol_status(cholesterol: ColumnOrName = "cholesterol") -> Column:
    """Categorize a fractional cholesterol value, such as a mean. A value of 239.5 is still borderline."""
    cholesterol = as_column(cholesterol)
    conditions = dict(zip(CHOLESTEROL_BANDS, (cholesterol < 200, cholesterol < 240)))
    return first_matching_label(conditions, CHOLESTEROL_BANDS[-1]).alias(
        "cholesterol_status"
    )


def bp_category(resting_bp: ColumnOrName = "resting_bp") -> Column:
    """The band of a resting blood pressure in mm Hg."""
    resting_bp = as_column(resting_bp)
    conditions = {"Normal": resting_bp < 120, "Prehypertension": resting_bp < 140}
    return first_matching_label(conditions, "Hypertension").alias("bp_category")


def bmi_category(bmi: ColumnOrName = "bmi") -> Column:
    """Map a body mass index to its weight category."""
    bmi = as_column(bmi)
    conditions = {"Underweight": bmi < 18.5, "Normal": bmi < 25, "Overweight": bmi < 30}
    return first_matching_label(conditions, "Obese").alias("bmi_category")
