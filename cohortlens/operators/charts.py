"""Build the dataset for each dashboard chart and story scene."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.categories import (
    age_group,
    bmi_category,
    bp_category,
    chest_pain_category,
    cholesterol_category,
)
from cohortlens.functions.columns import ColumnOrName, as_column, explode_rows
from cohortlens.functions.measures import (
    bin_start,
    has_disease,
    positive_or_null,
    percentage,
    ratio,
)
from cohortlens.operators.analyses import KPI_TOTALS
from cohortlens.operators.extracts import outcome
from cohortlens.operators.tallies import (
    COUNT_METRICS,
    build_agg_exprs,
    disease_rate_by,
    metrics_for_means,
    share_of_total,
    aggregate_metrics,
)
from cohortlens.runtime import broadcast_if_small

HISTOGRAM_WIDTH = 20
_SCATTER_AXES = ("resting_bp", "max_heart_rate")

# Dimensions used to break down the disease rate in each story scene.
STORY_SCENES = {
    "overview": ("total",),
    "risk_factors": ("cholesterol_category", "bp_category"),
    "demographics": ("age_group", "gender"),
    "clinical": ("resting_ecg", "slope", "num_major_vessels", "thal"),
}


def _text(value: ColumnOrName) -> Column:
    return as_column(value).cast("string")


def _mean_age() -> Column:
    return ratio("age_sum", "age_count").alias("avg_age")


def prevalence_by_age_group(patients: DataFrame) -> DataFrame:
    """Bar chart: record counts by age group and outcome, per gender and overall (null ``gender_filter``)."""
    group_cols = ["age_group", "has_disease"]
    counts = aggregate_metrics(
        patients,
        [F.col("gender").alias("gender_filter"), age_group(), outcome()],
        ["patient_count"],
    )
    grouped = counts.groupingSets(
        [["gender_filter", *group_cols], group_cols], "gender_filter", *group_cols
    )
    return grouped.agg(F.sum("patient_count").alias("patient_count"))


def cholesterol_histogram(
    patients: DataFrame, width: int = HISTOGRAM_WIDTH
) -> DataFrame:
    """Histogram: record counts per cholesterol bin. The default width aligns bins with category thresholds."""
    keys = [bin_start("cholesterol", width).alias("bin_start"), cholesterol_category()]
    return aggregate_metrics(patients, keys, ["patient_count"])


def risk_heatmap(patients: DataFrame) -> DataFrame:
    """Heatmap: the disease rate by age group and cholesterol category."""
    return disease_rate_by(patients, age_group(), cholesterol_category())


def gender_share(patients: DataFrame) -> DataFrame:
    """Pie chart: each gender's share of all records."""
    return share_of_total(patients, "gender")


def disease_share_by_gender(patients: DataFrame) -> DataFrame:
    """Pie chart: each gender's share of all disease cases."""
    return gender_share(patients.filter(has_disease())).withColumnRenamed(
        "patient_count", "disease_count"
    )


def bp_heart_rate_scatter(patients: DataFrame) -> DataFrame:
    """Scatter plot: one point per record, coloured by outcome and sized by age."""
    return patients.select("patient_id", *_SCATTER_AXES, outcome(), "age")


def bp_heart_rate_grid(patients: DataFrame, cell_size: int = 10) -> DataFrame:
    """Bin the scatter plot into a grid so it can be rendered at any data volume."""
    keys = [
        bin_start("resting_bp", cell_size).alias("bp_start"),
        bin_start("max_heart_rate", cell_size).alias("heart_rate_start"),
        outcome(),
    ]
    points = patients.filter(
        F.col("resting_bp").isNotNull() & F.col("max_heart_rate").isNotNull()
    )
    cells = aggregate_metrics(
        points, keys, ["patient_count", *metrics_for_means("age")]
    )
    return cells.select(
        "bp_start", "heart_rate_start", "has_disease", "patient_count", _mean_age()
    )


def scatter_sample(patients: DataFrame, size: int = 1000, seed: int = 0) -> DataFrame:
    """Return a deterministic stratified sample of up to ``size`` points per outcome.

    ``weight`` is the number of records each point represents. Records with the lowest key hashes are
    selected, and hashes far above the expected cutoff are filtered out before the shuffle. The margin
    keeps the probability of an undersized sample below 1e-100.
    """
    points = bp_heart_rate_scatter(patients).dropna(subset=list(_SCATTER_AXES))
    outcome_counts = broadcast_if_small(
        points.groupBy("has_disease").agg(F.count("*").alias("eligible"))
    )
    normalized_hash = F.xxhash64("patient_id", F.lit(seed)) / 2.0**64 + 0.5
    candidates = points.join(outcome_counts, "has_disease").filter(
        normalized_hash * F.col("eligible") <= 2 * size + 500
    )
    rank = F.row_number().over(
        Window.partitionBy("has_disease").orderBy(normalized_hash, "patient_id")
    )
    weight = F.col("eligible") / F.least("eligible", F.lit(size))
    sampled = candidates.withColumn("place", rank).filter(F.col("place") <= size)
    return sampled.select(*points.columns, weight.alias("weight"))


def disease_count_by_age(patients: DataFrame) -> DataFrame:
    """Line chart: disease cases by age, one line per gender."""
    return aggregate_metrics(patients, ["gender", "age"], ["disease_count"])


def disease_trend_line(patients: DataFrame) -> DataFrame:
    """Fit a least-squares regression of disease count on age for each gender."""
    regression_cols = ("disease_count", "age")
    return (
        disease_count_by_age(patients)
        .groupBy("gender")
        .agg(
            F.regr_slope(*regression_cols).alias("slope"),
            F.regr_intercept(*regression_cols).alias("intercept"),
            F.when(
                F.var_pop("age") > 0,
                F.coalesce(_r_squared(*regression_cols), F.lit(1.0)),
            ).alias("r2"),
            F.regr_count(*regression_cols).alias("n_points"),
        )
    )


def _r_squared(y: str, x: str) -> Column:
    return ratio(F.covar_pop(y, x) ** 2, F.var_pop(x) * F.var_pop(y))


def chest_pain_breakdown(patients: DataFrame) -> DataFrame:
    """Stacked bar chart: each outcome's percentage within each chest pain category."""
    category_total = F.sum("patient_count").over(
        Window.partitionBy("chest_pain_category")
    )
    counts = aggregate_metrics(
        patients, [chest_pain_category(), outcome()], ["patient_count"]
    )
    share = percentage("patient_count", "bar_total").alias("percentage")
    return counts.withColumn("bar_total", category_total).select(*counts.columns, share)


def _rates_by_level(
    patients: DataFrame, scenes: Mapping[str, Sequence[str]], *extra_keys: ColumnOrName
) -> DataFrame:
    keys = [
        cholesterol_category(),
        bp_category(),
        age_group(),
        "gender",
        *STORY_SCENES["clinical"],
        *extra_keys,
    ]
    aggregates = aggregate_metrics(patients, keys).withColumn("total", F.lit("All"))
    levels = explode_rows(
        {"scene": scene, "dimension": dimension, "level": _text(dimension)}
        for scene, dimensions in scenes.items()
        for dimension in dimensions
    )
    return disease_rate_by(
        aggregates.select(levels, *COUNT_METRICS), "scene", "dimension", "level"
    )


def story_scenes(patients: DataFrame) -> DataFrame:
    """Compute the disease rate by scene, dimension and level from a single pre-aggregation."""
    return _rates_by_level(patients, STORY_SCENES)


def story_findings(patients: DataFrame, min_z: float = 3.0) -> DataFrame:
    """Build the final scene: levels with a significantly higher disease rate than all other records.

    A level qualifies if its two-proportion z-score is at least ``min_z``. Results are sorted by descending
    ``excess_cases``: observed cases minus those expected at the other records' rate. Smoking and BMI are
    tested along with the scene dimensions; an unmeasured BMI has a null level.
    """
    bmi_level = F.when(F.isnotnull(positive_or_null("bmi")), bmi_category()).alias(
        "bmi_category"
    )
    rates = _rates_by_level(
        patients,
        STORY_SCENES | {"lifestyle": ("smoker", "bmi_category")},
        "smoker",
        bmi_level,
    )
    dimension_window = Window.partitionBy("dimension")
    level_count = F.col("patient_count")
    rate = F.col("disease_fraction")
    total_count, total_cases = (
        F.sum(metric).over(dimension_window) for metric in COUNT_METRICS
    )
    pooled_rate = total_cases / total_count
    others_rate = ratio(total_cases - F.col("disease_count"), total_count - level_count)
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / level_count + ratio(F.lit(1), total_count - level_count))
    )
    comparison_cols = {
        "others_fraction": others_rate,
        "excess_cases": (rate - others_rate) * level_count,
        "z": ratio(rate - others_rate, std_error),
    }
    findings = rates.withColumns(comparison_cols).filter(F.col("z") >= min_z)
    return findings.orderBy(F.desc("excess_cases"), "dimension", "level")


def aggregate_for_dashboard(patients: DataFrame, *by: str) -> DataFrame:
    """Aggregate all dashboard metrics in one scan, as two grouping sets distinguished by ``is_scatter``.

    The scatter plot axes use a separate grouping set because combining them with the other keys would
    produce nearly as many groups as records. Both sets include the ``by`` columns.
    """
    binned = patients.withColumn("bin_start", bin_start("cholesterol", HISTOGRAM_WIDTH))
    keys = ["age", "gender", "target", "chest_pain_type", "bin_start"]
    return binned.groupingSets(
        [[*by, *keys], [*by, *_SCATTER_AXES]], *by, *keys, *_SCATTER_AXES
    ).agg(
        (F.grouping("resting_bp") == 0).alias("is_scatter"),
        *build_agg_exprs(binned, KPI_TOTALS)
    )


def build_dashboard_marks(aggregates: DataFrame, *by: str) -> DataFrame:
    """Convert dashboard aggregates to chart marks in long format: ``(*by, chart, x, series, ...)``."""
    all_label = F.lit("All")
    cholesterol_label = cholesterol_category("bin_start")
    axes = {
        "kpi": (all_label, all_label),
        "age_bars": (age_group(), "target"),
        "histogram": ("bin_start", cholesterol_label),
        "heatmap": (age_group(), cholesterol_label),
        "gender_pie": ("gender", all_label),
        "scatter": _SCATTER_AXES,
        "age_trend": ("age", "gender"),
        "chest_pain": (chest_pain_category(), "target"),
    }
    marks = explode_rows(
        {"chart": chart, "x": _text(x), "series": _text(series)}
        for chart, (x, series) in axes.items()
    )
    keys = [*by, "chart", "x", "series"]
    metrics = [*COUNT_METRICS, *metrics_for_means("age")]
    exploded = aggregates.select(*by, marks, "is_scatter", *metrics)
    exploded = exploded.filter(F.col("is_scatter") == (F.col("chart") == "scatter"))
    return aggregate_metrics(exploded, keys, metrics).select(
        *keys, *COUNT_METRICS, _mean_age()
    )
