"""Estimate treatment effects by comparing treated subjects with matched controls.

The design is a landmark study with exact matching. Subjects are assigned to an arm at their *check-up*, the
last follow-up visit within a fixed window after baseline, and outcomes are measured only after that window.
Both arms require a check-up, and are matched on its timing. Otherwise early disease would be detected, and
excluded, in one arm more often than in the other. Unmeasured confounders can still bias the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.categories import age_group
from cohortlens.functions.columns import explode_rows
from cohortlens.functions.measures import has_disease, positive_or_null, ratio
from cohortlens.functions.risk import risk_level
from cohortlens.operators.tallies import sum_or_zero
from cohortlens.operators.visits import VISIT_ORDER, first_non_null, filter_valid_visits

LANDMARK_DAYS = 365

_CHANGE_TO_MEASURE = {
    "cholesterol_change": "cholesterol",
    "bp_change": "resting_bp",
    "bmi_change": "bmi",
}
_LONG_FOLLOW_UP_DAYS = 365
_CHECK_UP_PERIODS = 4


def _build_subject_histories(
    patients: DataFrame, landmark_days: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate visits to one row per subject followed past the landmark, including any ``extra_aggs``."""
    visit = F.struct(
        *VISIT_ORDER,
        "age",
        "gender",
        *(positive_or_null(c).alias(c) for c in _CHANGE_TO_MEASURE.values()),
    )
    visits_by_subject = filter_valid_visits(patients).groupBy("subject_id")
    histories = visits_by_subject.agg(
        F.min(visit).alias("first"),
        F.max(visit).alias("last"),
        F.min(F.when(has_disease(), F.col("observed_on"))).alias("diagnosed_on"),
        F.collect_set("observed_on").alias("days"),
        *extra_aggs,
    )
    follow_up_dates = F.filter(
        "days",
        lambda day: (day > F.col("first.observed_on")) & (day <= F.col("landmark")),
    )
    return (
        histories.withColumn("landmark", F.date_add("first.observed_on", landmark_days))
        .withColumn("check_up", F.array_max(follow_up_dates))
        .filter(F.col("last.observed_on") > F.col("landmark"))
    )


def _unpivot_outcomes(subjects: DataFrame) -> DataFrame:
    """Unpivot to one row per subject and non-null outcome.

    ``treatment`` is null for controls, and ``stratum`` is null for subjects without a check-up.
    """
    values = {
        outcome: F.col(f"last.{measure}").cast("double") - F.col(f"first.{measure}")
        for outcome, measure in _CHANGE_TO_MEASURE.items()
    }
    diagnosed_after_landmark = F.col("diagnosed_on") > F.col("landmark")
    values["new_diagnosis"] = F.when(F.isnull("diagnosed_on"), 0.0).when(
        diagnosed_after_landmark, 1.0
    )
    days_to_check_up, days_to_landmark = (
        F.datediff(day, "first.observed_on") for day in ("check_up", "landmark")
    )
    stratum = F.struct(
        age_group("first.age"),
        "first.gender",
        risk_level("first.cholesterol", "first.resting_bp"),
        F.ceil(ratio(_CHECK_UP_PERIODS * days_to_check_up, days_to_landmark)).alias(
            "check_up_period"
        ),
        (F.datediff("last.observed_on", "landmark") > _LONG_FOLLOW_UP_DAYS).alias(
            "long_follow_up"
        ),
    )
    has_baseline = F.isnull("started_on") | (
        F.col("started_on") >= F.col("first.observed_on")
    )
    outcomes = subjects.filter(has_baseline).select(
        F.when(F.isnotnull("check_up"), stratum).alias("stratum"),
        F.when(F.col("started_on") <= F.col("check_up"), F.col("treatment")).alias(
            "treatment"
        ),
        explode_rows(
            {"outcome": outcome, "value": value} for outcome, value in values.items()
        ),
    )
    return outcomes.filter(F.isnotnull("value"))


def _estimate_stratified_effects(subjects: DataFrame) -> DataFrame:
    """Estimate each ``treatment``'s average effect on the treated (ATT), using controls from the same strata."""
    arms = _unpivot_outcomes(subjects).groupBy("outcome", "stratum", "treatment")
    sum_of_squares = F.var_pop("value") * F.count("*")
    arm_stats = F.struct(
        F.count("*").alias("size"),
        F.avg("value").alias("mean"),
        sum_of_squares.alias("squares"),
    )
    arms = arms.agg(arm_stats.alias("arm"))
    controls = F.max(F.when(F.isnull("treatment"), F.col("arm"))).over(
        Window.partitionBy("outcome", "stratum")
    )
    unclassified = F.sum(F.expr("if(stratum IS NULL, arm.size, 0)")).over(
        Window.partitionBy("outcome")
    )
    strata = arms.withColumns(
        {"unclassified": unclassified, "controls": controls}
    ).filter(F.isnotnull("treatment"))
    n_treated = F.col("arm.size")
    n_controls = F.col("controls.size")

    def sum_matched(value: Column) -> Column:
        return sum_or_zero(F.when(n_controls > 0, value))

    treated_mean = ratio(
        sum_matched(n_treated * F.col("arm.mean")), sum_matched(n_treated)
    )
    control_mean = ratio(
        sum_matched(n_treated * F.col("controls.mean")), sum_matched(n_treated)
    )
    pooled_variance = ratio(
        sum_matched(F.col("arm.squares") + F.col("controls.squares")),
        sum_matched(n_treated + n_controls - 2),
    )
    squared_weights = ratio(
        sum_matched(n_treated + ratio(n_treated**2, n_controls)),
        sum_matched(n_treated) ** 2,
    )
    return strata.groupBy("treatment", "outcome").agg(
        sum_matched(n_treated).alias("treated_count"),
        sum_matched(n_controls).alias("control_count"),
        (F.sum(n_treated) - sum_matched(n_treated)).alias("unmatched_count"),
        F.max("unclassified").alias("unclassified_count"),
        treated_mean.alias("treated_mean"),
        control_mean.alias("control_mean"),
        (treated_mean - control_mean).alias("effect"),
        F.sqrt(pooled_variance * squared_weights).alias("std_error"),
    )


def treatment_effectiveness(
    patients: DataFrame, courses: DataFrame, landmark_days: int = LANDMARK_DAYS
) -> DataFrame:
    """Estimate each treatment's average effect on the treated, for changes in readings and for new diagnoses.

    ``courses`` has ``subject_id``, ``treatment`` and ``started_on``. Treatment names are trimmed and
    lowercased, and each subject's earliest course with a name and a date is used. Subjects who started it
    before their first visit are excluded, and those still untreated at their check-up are controls.

    Subjects are matched on age group, gender, baseline risk level, check-up timing and length of follow-up.
    ``control_mean`` reweights the controls to the stratum distribution of the treated. Estimates exclude treated
    subjects without a control (``unmatched_count``) and all subjects without a check-up (``unclassified_count``).
    """
    dated_courses = courses.dropna(subset="started_on")
    valid_courses = dated_courses.withColumn(
        "treatment", F.lower(F.trim("treatment"))
    ).filter("treatment <> ''")
    first_courses = valid_courses.groupBy("subject_id").agg(
        F.min(F.struct("started_on", "treatment")).alias("course")
    )
    subjects = _build_subject_histories(patients, landmark_days).join(
        first_courses.select("subject_id", "course.*"), "subject_id", "left"
    )
    return _estimate_stratified_effects(subjects)


def smoking_cessation_effects(
    patients: DataFrame, landmark_days: int = LANDMARK_DAYS
) -> DataFrame:
    """Run the landmark study for smoking cessation among baseline smokers, inferring quit dates from visits."""
    stopped_on = F.min(F.when(F.col("smoker") == 0, F.col("observed_on"))).alias(
        "started_on"
    )
    subjects = _build_subject_histories(
        patients, landmark_days, first_non_null("smoker").alias("smoker"), stopped_on
    )
    return _estimate_stratified_effects(
        subjects.filter("smoker = 1").withColumn("treatment", F.lit("stopping smoking"))
    )
