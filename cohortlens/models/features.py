"""Encode records as numeric features for the disease models.

The encoding is fixed instead of fitted, so it cannot leak held-out data and is stateless in streaming queries.
Zero is the baseline value of every feature, and missing values are imputed as zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.schema import FIELDS

CLINICAL_FACTORS = tuple(field for field in FIELDS if field != "target")
ALL_FACTORS = (*CLINICAL_FACTORS, "bmi", "smoker")
FOLDS = 5

# (centre, scale) for each numeric reading, based on typical adult values.
_NUMERIC_SCALING = {
    "age": (55, 10),
    "resting_bp": (130, 20),
    "cholesterol": (230, 50),
    "max_heart_rate": (150, 25),
    "oldpeak": (1, 1),
    "bmi": (27, 5),
}
# Clip implausible readings to this absolute z-score.
_MAX_Z_SCORE = 5

# Levels to one-hot encode. Any other value is treated as the reference level.
_CATEGORICAL_LEVELS = {
    "gender": ("Male",),
    "chest_pain_type": (1, 2, 3, 4),
    "fasting_blood_sugar": (1,),
    "resting_ecg": (1, 2),
    "exercise_induced_angina": (1,),
    "slope": (2, 3),
    "num_major_vessels": (1, 2, 3),
    "thal": (6, 7),
    "smoker": (1,),
}


def _encode(factor: str) -> dict[str, str]:
    if factor in _CATEGORICAL_LEVELS:
        return {
            f"{factor}_{level}": f"tinyint({factor} <=> {level!r})"
            for level in _CATEGORICAL_LEVELS[factor]
        }
    centre, scale = _NUMERIC_SCALING[factor]
    # ST depression (oldpeak) is the only reading where zero and negative values are valid.
    is_measured = f"{factor} IS NOT NULL" if factor == "oldpeak" else f"{factor} > 0"
    z_score = f"if({is_measured}, (double({factor}) - {centre}) / {scale}, 0)"
    return {
        f"{factor}_scaled": f"greatest(least({z_score}, {_MAX_Z_SCORE}), -{_MAX_Z_SCORE})"
    }


def feature_terms(*factors: str) -> dict[str, str]:
    """Return Spark SQL expressions that encode the factors, keyed by feature name. Features are never null."""
    return {
        name: feature for factor in factors for name, feature in _encode(factor).items()
    }


def encode(*factors: str) -> dict[str, Column]:
    """Return Column expressions that encode the factors, keyed by feature name."""
    return {name: F.expr(feature) for name, feature in feature_terms(*factors).items()}


def assign_fold(person_id: Column, num_folds: int = FOLDS) -> Column:
    """Assign a fold by hashing the person ID, so all of a person's records get the same fold in every run."""
    return F.pmod(F.xxhash64(person_id), num_folds).cast("int").alias("fold")
