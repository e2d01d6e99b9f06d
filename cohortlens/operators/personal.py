"""Personal health monitoring: compare subjects with benchmarks and peers, and track changes over time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.categories import age_decade
from cohortlens.functions.columns import (
    ColumnOrName,
    sum_columns,
    as_column,
    explode_rows,
)
from cohortlens.functions.risk import HEALTHY_LIMITS, risk_level
from cohortlens.operators.visits import (
    first_non_null,
    last_non_null,
    filter_valid_visits,
    with_previous_visit,
)
from cohortlens.runtime import broadcast_if_small


def _delta(current: ColumnOrName, previous: ColumnOrName) -> Column:
    return as_column(current).cast("long") - as_column(previous)


def benchmark_comparison(
    patients: DataFrame, limits: Mapping[str, float] = HEALTHY_LIMITS
) -> DataFrame:
    """Return one row per record and metric with the value, its gap to the limit and whether it is below."""
    metric_rows = explode_rows(
        {
            "metric": metric,
            "value": F.col(metric).cast("double"),
            "benchmark": float(limit),
        }
        for metric, limit in limits.items()
    )
    value = F.col("value")
    benchmark = F.col("benchmark")
    comparison_cols = {"gap": value - benchmark, "is_below": value < benchmark}
    return patients.select("patient_id", metric_rows).withColumns(comparison_cols)


def risk_progress(patients: DataFrame, row_count: int | None = None) -> DataFrame:
    """Compare each visit's readings and risk level with the subject's previous visit.

    Passing ``row_count`` avoids a scan to count the records. It affects only partitioning.
    """
    previous_risk_level = risk_level("previous.cholesterol", "previous.resting_bp")
    return with_previous_visit(
        patients, ["cholesterol", "resting_bp"], row_count
    ).select(
        "patient_id",
        "subject_id",
        "observed_on",
        F.col("previous.patient_id").alias("previous_patient_id"),
        F.datediff("observed_on", "previous.observed_on").alias("days_since_previous"),
        _delta("cholesterol", "previous.cholesterol").alias("cholesterol_change"),
        _delta("resting_bp", "previous.resting_bp").alias("bp_change"),
        F.when(F.isnotnull("previous"), previous_risk_level).alias(
            "previous_risk_level"
        ),
        risk_level(),
    )


def personal_dashboard(patients: DataFrame) -> DataFrame:
    """Return each subject's latest non-null readings, change from baseline and number of limits reached."""
    subjects = (
        filter_valid_visits(patients)
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("visit_count"),
            F.min("observed_on").alias("first_on"),
            F.max("observed_on").alias("last_on"),
            *(last_non_null(measure).alias(measure) for measure in HEALTHY_LIMITS),
            _delta(last_non_null("cholesterol"), first_non_null("cholesterol")).alias(
                "cholesterol_change"
            ),
            _delta(last_non_null("resting_bp"), first_non_null("resting_bp")).alias(
                "bp_change"
            ),
        )
    )
    limit_flags = (
        F.when(F.col(name) >= limit, 1).otherwise(0)
        for name, limit in HEALTHY_LIMITS.items()
    )
    return subjects.select(
        "*", risk_level(), sum_columns(limit_flags).alias("limits_reached")
    )


def peer_percentiles(patients: DataFrame) -> DataFrame:
    """For each record, compute the fraction of measured peer readings less than or equal to its own.

    Peers have the same gender and age decade. The cumulative distribution is computed over distinct
    readings and joined back to the records, which avoids sorting entire peer groups.
    """
    output_cols = {
        "cholesterol": "cholesterol_percentile",
        "resting_bp": "bp_percentile",
    }
    peer_keys = ["gender", "age_decade"]
    records = patients.select("patient_id", "gender", age_decade(), *output_cols)
    readings = records.unpivot(
        peer_keys, list(output_cols), "measure", "reading"
    ).filter(F.col("reading") > 0)
    peer_window = Window.partitionBy(*peer_keys, "measure")
    percentile = F.sum("count").over(peer_window.orderBy("reading")) / F.sum(
        "count"
    ).over(peer_window)
    counts = readings.groupBy(*peer_keys, "measure", "reading").count()
    percentiles = broadcast_if_small(
        counts.select(*peer_keys, "measure", "reading", percentile.alias("share"))
    )

    for measure, output_col in output_cols.items():
        lookup = percentiles.filter(F.col("measure") == measure)
        lookup = lookup.select(
            *peer_keys,
            F.col("reading").alias(measure),
            F.col("share").alias(output_col),
        )
        records = records.join(lookup, [*peer_keys, measure], "left")
    return records.select("patient_id", *peer_keys, *output_cols.values())
