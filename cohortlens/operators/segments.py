"""Segment patients by age, gender, BMI, cholesterol and smoking status, and build outreach lists."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.categories import (
    age_group,
    bmi_category,
    cholesterol_category,
)
from cohortlens.functions.columns import ColumnOrName
from cohortlens.operators.tallies import (
    COUNT_METRICS,
    build_agg_exprs,
    disease_rate_by,
    grand_totals,
    is_aggregated,
)
from cohortlens.operators.visits import get_latest_visits
from cohortlens.runtime import broadcast_if_small

SEGMENT_KEYS = ("age_group", "gender", "bmi_category", "cholesterol_category", "smoker")


def _segment_columns() -> list[ColumnOrName]:
    return [age_group(), "gender", bmi_category(), cholesterol_category(), "smoker"]


def aggregate_by_segment_and_day(patients: DataFrame) -> DataFrame:
    """Count records and cases per segment and per examination date in one scan. ``is_day`` flags the date rows.

    Segments and dates are separate grouping sets, so the output has just one row per segment plus one per date.
    """
    segmented = patients.select(*_segment_columns(), "observed_on", "target")
    return segmented.groupingSets(
        [SEGMENT_KEYS, ["observed_on"]], *SEGMENT_KEYS, "observed_on"
    ).agg(
        (F.grouping("observed_on") == 0).alias("is_day"),
        *build_agg_exprs(segmented, COUNT_METRICS)
    )


def high_risk_segments(
    patients: DataFrame, min_size: int = 10, top_n: int = 20
) -> DataFrame:
    """Return the top segments by disease rate. Ties are broken by larger size, then by segment keys."""
    sort_order = [F.desc("disease_fraction"), F.desc("patient_count"), *SEGMENT_KEYS]
    is_segmented = is_aggregated(patients) and set(SEGMENT_KEYS) <= set(
        patients.columns
    )
    segment_cols = SEGMENT_KEYS if is_segmented else _segment_columns()
    rates = disease_rate_by(patients, *segment_cols).filter(
        F.col("patient_count") >= min_size
    )
    top_segments = rates.orderBy(*sort_order).limit(top_n)
    return top_segments.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def elevated_risk_segments(
    patients: DataFrame, min_size: int = 10, min_lift: float = 1.5
) -> DataFrame:
    """Return the segments whose disease rate is at least ``min_lift`` times the overall rate."""
    lift = Fraction(min_lift).limit_denominator(1000)
    rates = disease_rate_by(patients, *_segment_columns())
    totals = grand_totals(rates, *COUNT_METRICS)
    # Cross-multiply as decimals so rounding cannot exclude a segment exactly at the threshold.
    observed = (
        F.col("disease_count").cast("decimal(19,0)")
        * totals["patient_count"]
        * lift.denominator
    )
    threshold = (
        F.col("patient_count").cast("decimal(19,0)")
        * totals["disease_count"]
        * lift.numerator
    )
    return rates.filter((F.col("patient_count") >= min_size) & (observed >= threshold))


def campaign_list(
    patients: DataFrame, min_size: int = 10, min_lift: float = 1.5
) -> DataFrame:
    """Return the subjects whose latest visit is disease-free but falls in an elevated-risk segment."""
    elevated_segments = elevated_risk_segments(patients, min_size, min_lift).select(
        F.struct(*SEGMENT_KEYS).alias("segment"),
        F.col("disease_fraction").alias("segment_fraction"),
    )
    healthy_subjects = (
        get_latest_visits(
            patients, ["age", "gender", "bmi", "cholesterol", "smoker", "target"]
        )
        .filter(F.col("target") == 0)
        .select(
            "subject_id", "patient_id", F.struct(*_segment_columns()).alias("segment")
        )
    )
    eligible_subjects = healthy_subjects.join(
        broadcast_if_small(elevated_segments), "segment"
    )
    return eligible_subjects.select(
        "subject_id", "patient_id", "segment.*", "segment_fraction"
    )
