"""Operators that treat a subject's records as an ordered series of visits.

``subject_id`` can be heavily skewed, for example when walk-in patients share one ID. Every operator
here either aggregates before shuffling or splits a skewed subject across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import ColumnOrName
from cohortlens.functions.measures import has_disease
from cohortlens.operators.skew import with_previous

VISIT_ORDER = ("observed_on", "patient_id")


def filter_valid_visits(patients: DataFrame) -> DataFrame:
    """Keep records that have both a subject ID and an observation date."""
    return patients.filter(F.isnotnull("subject_id") & F.isnotnull("observed_on"))


def first_non_null(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the first non-null value in visit order."""
    return F.min_by(value, F.when(F.isnotnull(value), F.struct(*VISIT_ORDER)))


def last_non_null(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the last non-null value in visit order."""
    return F.max_by(value, F.when(F.isnotnull(value), F.struct(*VISIT_ORDER)))


def get_latest_visits(patients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the date, key and given columns of each subject's latest visit."""
    latest_visit = F.max(F.struct(*VISIT_ORDER, *columns)).alias("visit")
    return (
        filter_valid_visits(patients)
        .groupBy("subject_id")
        .agg(latest_visit)
        .select("subject_id", "visit.*")
    )


def with_previous_visit(
    patients: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Return each visit's given columns, plus a ``previous`` struct of their values at the subject's prior visit."""
    lag_cols = [*VISIT_ORDER, *columns]
    visits = filter_valid_visits(patients).select("subject_id", *lag_cols)
    return with_previous(
        visits,
        "subject_id",
        VISIT_ORDER,
        lag_cols,
        patients.count() if row_count is None else row_count,
    )


def build_disease_free_cohort(patients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per subject who was disease-free at their first visit, with that visit's columns.

    ``onset`` indicates whether the subject was later diagnosed. ``days`` is the time from ``first_on``
    to the first diagnosis, censored at the last visit if there was none.
    """
    subjects = (
        filter_valid_visits(patients)
        .groupBy("subject_id")
        .agg(
            F.min(F.struct(*VISIT_ORDER, "target", *columns)).alias("entry"),
            F.min(F.when(has_disease(), F.col("observed_on"))).alias("onset_on"),
            F.max("observed_on").alias("last_on"),
        )
    )
    return subjects.filter(F.col("entry.target") == 0).select(
        "subject_id",
        F.col("entry.observed_on").alias("first_on"),
        *(f"entry.{name}" for name in columns),
        F.isnotnull("onset_on").alias("onset"),
        F.datediff(F.coalesce("onset_on", "last_on"), "entry.observed_on").alias(
            "days"
        ),
    )
