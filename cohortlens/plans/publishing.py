"""Publish the extracts, the analysis report and the dashboard's datasets from stored records."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortlens.functions.categories import age_group, cholesterol_category
from cohortlens.operators import analyses, charts
from cohortlens.operators.cohorts import (
    HEATMAP_AXES,
    STANDARD_COHORT,
    Cohort,
    join_cells_to_selections,
    select_cohort,
)
from cohortlens.operators.extracts import EXTRACTS
from cohortlens.operators.tallies import sum_or_zero, aggregate_metrics
from cohortlens.runtime import cached, run_concurrently, create_local_df
from cohortlens.sources.csv_files import write_csv

log = logging.getLogger(__name__)


def _write_csv_with_metrics(
    df: DataFrame, path: str, metric: Column
) -> tuple[int, int]:
    """Write ``df`` as CSV and return its row count and the value of ``metric``, both observed during the write."""
    observation = Observation()
    write_csv(
        df.observe(observation, F.count("*").alias("rows"), metric.alias("total")), path
    )
    log.info("wrote %d rows to %s", observation.get["rows"], path)
    return observation.get["rows"], observation.get["total"]


def export_extracts(patients: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the four CSV extracts under ``output_dir``, and return their row, column and case counts."""

    def write_extract(name: str) -> tuple:
        extract = EXTRACTS[name](patients)
        is_grouped = "disease_count" in extract.columns
        case_count_expr = (
            sum_or_zero("disease_count")
            if is_grouped
            else F.count_if(F.col("has_disease") == 1)
        )
        row_count, disease_count = _write_csv_with_metrics(
            extract, f"{output_dir}/{name}", case_count_expr
        )
        return name, row_count, len(extract.columns), disease_count

    spark = patients.sparkSession
    schema = "extract string, row_count bigint, column_count int, disease_count bigint"
    return create_local_df(
        spark,
        run_concurrently(spark, *(partial(write_extract, name) for name in EXTRACTS)),
        schema,
    )


def analysis_report(patients: DataFrame, output_dir: str) -> DataFrame:
    """Write the seven standard analyses as CSV, and return each one's row count and number of records covered.

    The six grouped analyses share one scan of the records.
    """
    spark = patients.sparkSession
    with cached(analyses.aggregate_for_analyses(patients)) as aggregates:
        results = {
            name: analysis(aggregates)
            for name, analysis in analyses.GROUPED_ANALYSES.items()
        }
        results["high_risk_patients"] = analyses.high_risk_patients(patients)

        def write_analysis(name: str) -> tuple:
            count_cols = {"patient_count", "total_patients"}.intersection(
                results[name].columns
            )
            records_covered = (
                sum_or_zero(count_cols.pop()) if count_cols else F.count("*")
            )
            return name, *_write_csv_with_metrics(
                results[name], f"{output_dir}/{name}", records_covered
            )

        summary = run_concurrently(
            spark, *(partial(write_analysis, name) for name in results)
        )
    return create_local_df(
        spark, summary, "analysis string, row_count bigint, records_covered bigint"
    )


def _publish_dashboard(marks: DataFrame, kpis: DataFrame, output_dir: str) -> DataFrame:
    spark = marks.sparkSession
    charts_dir = f"{output_dir}/charts"
    chart_writer = marks.write.option("partitionOverwriteMode", "static").partitionBy(
        "chart"
    )
    run_concurrently(
        spark,
        lambda: chart_writer.parquet(charts_dir, mode="overwrite"),
        lambda: kpis.write.json(
            f"{output_dir}/kpis", mode="overwrite", ignoreNullFields=False
        ),
    )
    return spark.read.schema(marks.schema).parquet(charts_dir).select(*marks.columns)


def dashboard_refresh(
    patients: DataFrame, output_dir: str, cohort: Cohort = STANDARD_COHORT
) -> DataFrame:
    """Apply the cohort filter once, overwrite all dashboard datasets, and return the published chart marks.

    ``charts`` is written as Parquet partitioned by chart, and ``kpis`` as a JSON record.
    """
    with cached(
        charts.aggregate_for_dashboard(select_cohort(patients, cohort))
    ) as aggregates:
        kpis = analyses.kpi_summary(aggregates.filter(~F.col("is_scatter")))
        return _publish_dashboard(
            charts.build_dashboard_marks(aggregates), kpis, output_dir
        )


def linked_dashboard(
    patients: DataFrame,
    selections: DataFrame,
    output_dir: str,
    cohort: Cohort = Cohort(),
) -> DataFrame:
    """Publish the same datasets as :func:`dashboard_refresh`, cross-filtered by each heat map selection.

    The records are scanned once for all selections. A selection with no matching records still gets a KPI row.
    """
    categorized = select_cohort(patients, cohort).select(
        "*", age_group(), cholesterol_category()
    )
    with cached(
        charts.aggregate_for_dashboard(categorized, *HEATMAP_AXES)
    ) as aggregates:
        selected = join_cells_to_selections(aggregates, selections)
        totals = aggregate_metrics(
            selected.filter(~F.col("is_scatter")), ["selection_id"], analyses.KPI_TOTALS
        )
        totals = (
            selections.select("selection_id")
            .distinct()
            .join(totals, "selection_id", "left")
            .fillna(0)
        )
        kpis = totals.select("selection_id", *analyses.kpi_columns())
        return _publish_dashboard(
            charts.build_dashboard_marks(selected, "selection_id"), kpis, output_dir
        )
