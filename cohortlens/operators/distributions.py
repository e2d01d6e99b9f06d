"""Exact and sketch-based quantiles of clinical measures, and approximate distinct subject counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import explode_rows
from cohortlens.functions.measures import positive_or_null
from cohortlens.functions.risk import risk_level
from cohortlens.operators.visits import filter_valid_visits

MEASURES = ("age", "cholesterol", "resting_bp", "max_heart_rate", "oldpeak", "bmi")
PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Sketch sizes: a rank error of about 0.07 percentage points, and a count error of about 0.5%.
_QUANTILE_SKETCH_SIZE = 4000
_DISTINCT_SKETCH_BITS = 15


def _values() -> list[Column]:
    """Return the measure columns cast to double, with unmeasured cholesterol as null."""
    measure_cols = {
        name: positive_or_null(name) if name == "cholesterol" else F.col(name)
        for name in MEASURES
    }
    return [value.cast("double").alias(name) for name, value in measure_cols.items()]


def measure_quartiles(patients: DataFrame, by: str = "target") -> DataFrame:
    """Compute the exact five-number summary of each measure per group, using linear interpolation.

    The measures have low cardinality, so quartiles are derived from cumulative counts of distinct values.
    """
    values = patients.select(
        by, F.posexplode(F.array(*_values())).alias("index", "value")
    )
    counts = values.filter(F.isnotnull("value")).groupBy("index", by, "value").count()
    group_window = Window.partitionBy("index", by)
    cumulative_counts = counts.withColumns(
        {
            "at_most": F.sum("count").over(group_window.orderBy("value")),
            "size": F.sum("count").over(group_window),
        }
    )

    def quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * probability
        lower = F.min(F.when(F.col("at_most") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("at_most") > F.ceil(position), F.col("value")))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    summaries = cumulative_counts.groupBy("index", by).agg(
        F.sum("count").alias("value_count"),
        F.min("value").alias("min_value"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        F.max("value").alias("max_value"),
    )
    return summaries.select(
        F.get(F.lit(list(MEASURES)), "index").alias("measure"), "*"
    ).drop("index")


def approx_measure_quantiles(
    patients: DataFrame, by: str = "gender", percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of each measure per group in one pass using KLL sketches.

    Every estimate is an observed value. The sketches are randomised, so results can vary slightly by run.
    """
    sketches = (
        patients.select(by, *_values())
        .groupBy(by)
        .agg(
            *(
                F.kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE).alias(name)
                for name in MEASURES
            )
        )
        .select(
            by,
            explode_rows({"measure": name, "sketch": F.col(name)} for name in MEASURES),
        )
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("value_count") > 0)
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percents)), estimates)
    ).alias("percent", "estimate")
    return sketches.select("*", exploded_estimates).select(
        "measure", by, "percent", "value_count", "estimate"
    )


def approx_distinct_subjects(patients: DataFrame) -> DataFrame:
    """Count visits and approximate distinct subjects by year and risk level, with subtotals and a grand total.

    Subtotals merge the HyperLogLog sketches of the finest-grained groups, so a subject in several
    groups is counted once and the records are scanned once.
    """
    sketches = (
        filter_valid_visits(patients)
        .groupBy(F.year("observed_on").alias("year"), risk_level())
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("subject_id", _DISTINCT_SKETCH_BITS).alias("people"),
        )
    )
    return sketches.cube("year", "risk_level").agg(
        F.sum("visits").alias("patient_count"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("subject_estimate"),
    )
