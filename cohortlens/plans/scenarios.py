"""Load staged files into a new store and publish the clinical, policy and personal views."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.personal import benchmark_comparison, risk_progress
from cohortlens.operators.regions import get_current_regions, regional_prevalence
from cohortlens.operators.segments import (
    high_risk_segments,
    aggregate_by_segment_and_day,
)
from cohortlens.operators.trends import prevalence_over_time
from cohortlens.plans.loading import LoadReport, load_patients
from cohortlens.runtime import cached, run_concurrently
from cohortlens.sources.csv_files import INPUT_ORDER
from cohortlens.sources.store import PatientStore


def publish_scenarios(
    patients: DataFrame,
    geography: DataFrame,
    output_dir: str,
    row_count: int | None = None,
) -> None:
    """Write the five tables used by the three scenarios, each to its own subdirectory of ``output_dir``.

    The segment and trend tables share one scan of the records. Passing ``row_count`` avoids an extra scan.
    """
    with cached(aggregate_by_segment_and_day(patients)) as aggregates:
        views = {
            "high_risk_segments": high_risk_segments(
                aggregates.filter(~F.col("is_day"))
            ),
            "regional_prevalence": regional_prevalence(patients, geography),
            "prevalence_over_time": prevalence_over_time(
                aggregates.filter(F.col("is_day"))
            ),
            "benchmark_comparison": benchmark_comparison(patients),
            "risk_progress": risk_progress(patients, row_count),
        }
        write_tasks = (
            partial(view.write.parquet, f"{output_dir}/{name}")
            for name, view in views.items()
        )
        run_concurrently(patients.sparkSession, *write_tasks)


def load_to_scenarios(
    records: DataFrame, geography: DataFrame, store: PatientStore, output_dir: str
) -> LoadReport:
    """Load an ordered scan of staged CSV, including optional columns, and publish the scenarios from the store."""
    report = load_patients(records, store, f"{output_dir}/quarantine", INPUT_ORDER)
    publish_scenarios(
        store.read(with_context=True), geography, output_dir, report.rows_loaded
    )
    return report


def records_in_context(
    store: PatientStore, geography: DataFrame, output_dir: str
) -> DataFrame:
    """Enrich stored records with the subject's current region and published cholesterol change since the prior visit."""
    records = store.read(with_context=True)
    progress = store.spark.read.parquet(f"{output_dir}/risk_progress")
    progress = progress.select(
        "patient_id", "previous_patient_id", "cholesterol_change"
    )
    # Reshuffle the regions so Spark can split a skewed subject's records across tasks in the join.
    regions = get_current_regions(geography).hint("rebalance")
    enriched = records.join(regions, "subject_id", "left").join(
        progress, "patient_id", "left"
    )
    output_cols = [
        "patient_id",
        "subject_id",
        "observed_on",
        "bmi",
        "smoker",
        "area_type",
        "target",
        "region",
    ]
    return enriched.select(*output_cols, *progress.columns[1:])
