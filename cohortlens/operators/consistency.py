"""Cross-record consistency checks: per subject, per file and between tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import explode_rows, first_matching_label
from cohortlens.functions.measures import has_disease
from cohortlens.functions.numerals import to_number
from cohortlens.operators.tallies import sum_or_zero
from cohortlens.schema import FIELD_TYPES


def find_subject_conflicts(patients: DataFrame, max_spread: int = 2) -> DataFrame:
    """Find subjects with conflicting records, for example because of a shared or mistyped ID.

    A subject is flagged if they are recorded as both male and female, if their implied birth years differ
    by more than ``max_spread``, or if they are recorded as disease-free on a date after a diagnosis.
    """
    observed_on = F.col("observed_on")
    birth_year = F.year("observed_on").cast("long") - F.col("age")
    diagnosed_on = F.min(F.when(has_disease(), observed_on))
    last_healthy_on = F.max(F.when(F.col("target") == 0, observed_on))
    subjects = (
        patients.filter(F.isnotnull("subject_id"))
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("record_count"),
            (
                F.bool_or(F.col("gender") == "Male")
                & F.bool_or(F.col("gender") == "Female")
            ).alias("two_genders"),
            (F.max(birth_year) - F.min(birth_year)).alias("birth_year_spread"),
            (last_healthy_on > diagnosed_on)
            .eqNullSafe(True)
            .alias("diagnosis_reverted"),
        )
    )
    return subjects.filter(
        F.col("two_genders")
        | (F.col("birth_year_spread") > max_spread)
        | F.col("diagnosis_reverted")
    )


def detect_chest_pain_coding(records: DataFrame, by: str = "file_name") -> DataFrame:
    """Detect whether each staged file uses zero-based or one-based chest pain codes.

    Both encodings have four codes, so only a 0 or a 4 distinguishes them. A one-based file loads without
    errors, but its chest pain labels are off by one.
    """
    code = F.col("code")
    code_counts = (
        records.select(
            by,
            F.expr(to_number("chest_pain_type", FIELD_TYPES["chest_pain_type"])).alias(
                "code"
            ),
        )
        .groupBy(by)
        .agg(
            F.count(code).alias("coded_count"),
            F.count_if(code == 0).alias("zero_count"),
            F.count_if(code == 4).alias("four_count"),
        )
    )
    has_zero = F.col("zero_count") > 0
    has_four = F.col("four_count") > 0
    coding_conditions = {
        "mixed": has_zero & has_four,
        "from_0": has_zero,
        "from_1": has_four,
    }
    return code_counts.withColumn(
        "coding", first_matching_label(coding_conditions, "unknown")
    )


def audit_geography(patients: DataFrame, geography: DataFrame) -> DataFrame:
    """Count the subjects and records affected by each data quality issue in the address history."""
    visit_summary = patients.groupBy("subject_id").agg(
        F.count("*").alias("records"), F.min("observed_on").alias("first_on")
    )
    address_summary = (
        geography.groupBy("subject_id", "valid_from")
        .agg(
            (F.min("region") != F.max("region")).alias("torn"),
            (F.count("region") == 0).alias("unnamed"),
        )
        .groupBy("subject_id")
        .agg(
            F.min("valid_from").alias("registered_on"),
            F.bool_or("torn").alias("torn"),
            F.max_by("unnamed", "valid_from").alias("unnamed"),
        )
    )
    issues = {
        "no_subject": F.isnull("subject_id"),
        "never_registered": F.isnotnull("subject_id") & F.isnull("registered_on"),
        "registered_late": F.col("registered_on") > F.col("first_on"),
        "two_regions_on_one_day": F.col("torn"),
        "current_region_unnamed": F.col("unnamed"),
        "never_examined": F.isnull("records"),
    }
    totals = visit_summary.join(address_summary, "subject_id", "full").agg(
        *(
            F.count(F.when(condition, F.col("subject_id"))).alias(f"{name}_subjects")
            for name, condition in issues.items()
        ),
        *(
            sum_or_zero(F.when(condition, F.col("records"))).alias(f"{name}_records")
            for name, condition in issues.items()
        ),
    )
    return totals.select(
        explode_rows(
            {
                "issue": name,
                "subject_count": F.col(f"{name}_subjects"),
                "record_count": F.col(f"{name}_records"),
            }
            for name in issues
        )
    )
