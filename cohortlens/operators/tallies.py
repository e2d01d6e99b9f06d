"""Additive grouped metrics shared by analyses, charts and streams.

An aggregate can be rolled up by any of its keys, and two aggregates can be unioned and re-aggregated,
with the same result as aggregating the raw records. Every operator built on :func:`aggregate_metrics`
therefore accepts either raw records or a pre-aggregated DataFrame with the required keys and metrics.
Pre-aggregated input is detected from column metadata, never from column names.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import ColumnOrName
from cohortlens.functions.measures import (
    disease_fraction,
    has_disease,
    positive_or_null,
    percentage,
)
from cohortlens.functions.risk import on_high_risk_list

COUNT_METRICS = ("patient_count", "disease_count")

_METRIC_METADATA_KEY = "cohortlens.total"

# Metrics are named <input>_<statistic>, e.g. "bp_sum". Null input values are ignored.
_METRIC_INPUTS = {
    "patient": lambda: F.lit(1),
    "disease": lambda: F.when(has_disease(), 1),
    "high_risk": lambda: F.when(on_high_risk_list(), 1),
    "age": lambda: F.col("age"),
    "cholesterol": lambda: F.col("cholesterol"),
    "measured_cholesterol": lambda: positive_or_null("cholesterol"),
    "bp": lambda: F.col("resting_bp"),
    "heart_rate": lambda: F.col("max_heart_rate"),
}


def sum_or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


_RECORD_AGG_FUNCTIONS = {
    "count": F.count,
    "sum": sum_or_zero,
    "min": F.min,
    "max": F.max,
}
_REAGG_FUNCTIONS = {**_RECORD_AGG_FUNCTIONS, "count": sum_or_zero}


def metrics_for_means(*input_names: str) -> list[str]:
    """Return the count and sum metric names needed to compute the mean of each input."""
    return [
        f"{input_name}_{statistic}"
        for input_name in input_names
        for statistic in ("count", "sum")
    ]


def as_metric(value: Column, name: str) -> Column:
    """Alias a column and attach the metric metadata that marks its DataFrame as aggregated."""
    return value.alias(name, metadata={_METRIC_METADATA_KEY: True})


def is_aggregated(df: DataFrame) -> bool:
    return any(_METRIC_METADATA_KEY in field.metadata for field in df.schema)


@cache
def _build_agg_expr(total: str, over_tally: bool) -> Column:
    """Build the aggregate expression for the metric ``total``, re-aggregating it if ``over_tally`` is true.

    Cached because building a dashboard's expressions takes as long as running them on a small table.
    """
    input_name, _, statistic = total.rpartition("_")
    if over_tally:
        return as_metric(_REAGG_FUNCTIONS[statistic](total), total)
    return as_metric(
        _RECORD_AGG_FUNCTIONS[statistic](_METRIC_INPUTS[input_name]()), total
    )


def build_agg_exprs(df: DataFrame, metrics: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions that compute the named metrics over ``df``."""
    return [_build_agg_expr(metric, is_aggregated(df)) for metric in metrics]


def aggregate_metrics(
    df: DataFrame, keys: Sequence[ColumnOrName], metrics: Sequence[str] = COUNT_METRICS
) -> DataFrame:
    """Group by ``keys`` and compute the named metrics."""
    return df.groupBy(*keys).agg(*build_agg_exprs(df, metrics))


def sorted_groups(groups: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort a small aggregate in a single partition, avoiding a sampling job and a second shuffle."""
    return groups.coalesce(1).sortWithinPartitions(*order)


def disease_rate_by(patients: DataFrame, *dimensions: ColumnOrName) -> DataFrame:
    """Compute the record count, case count and disease rate (0 to 1) by the given dimensions."""
    return aggregate_metrics(patients, dimensions).select("*", disease_fraction())


def grand_totals(groups: DataFrame, *count_cols: str) -> Column:
    """Return a scalar subquery with a struct of each count column summed over all groups.

    Pass all of the count columns in ``groups`` so Spark reuses the shuffle instead of rescanning the input.
    """
    return groups.agg(
        F.struct(*(F.sum(name).alias(name) for name in count_cols))
    ).scalar()


def share_of_total(patients: DataFrame, key: ColumnOrName) -> DataFrame:
    """Compute the record count and percentage of all records for each value of ``key``."""
    groups = aggregate_metrics(patients, [key], ["patient_count"])
    share = percentage("patient_count", "everyone.patient_count").alias("percentage")
    return groups.withColumn("everyone", grand_totals(groups, "patient_count")).select(
        *groups.columns, share
    )
