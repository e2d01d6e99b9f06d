"""Apply dashboard filters individually, in combination, from chart selections or from saved states."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.categories import (
    AGE_GROUPS,
    CHOLESTEROL_BANDS,
    age_group,
    cholesterol_category,
)
from cohortlens.functions.columns import ColumnOrName, all_of, as_column, explode_rows
from cohortlens.functions.risk import RISK_LEVELS, risk_level
from cohortlens.operators.analyses import KPI_TOTALS, kpi_columns
from cohortlens.operators.tallies import disease_rate_by, aggregate_metrics

Range = tuple[int | None, int | None]

# The full ranges of the dashboard's three sliders.
AGE_RANGE = (20, 80)
CHOLESTEROL_RANGE = (100, 400)
BP_RANGE = (80, 200)

HEATMAP_AXES = {"age_group": AGE_GROUPS, "cholesterol_category": CHOLESTEROL_BANDS}

# Nearly all ages, cholesterol readings and blood pressures are below this.
_MAX_BUCKETED_VALUE = 512


def _in_range(
    col_name: str, low: Column | int | None, high: Column | int | None
) -> Column:
    value = F.col(col_name)
    low = F.lit(low)
    high = F.lit(high)
    return (low.isNull() | (value >= low)) & (high.isNull() | (value <= high))


def _matches(value: ColumnOrName, filter_value: Column | str | int | None) -> Column:
    filter_value = F.lit(filter_value)
    return filter_value.isNull() | (as_column(value) == filter_value)


@dataclass(frozen=True)
class Cohort:
    """Settings for the six dashboard filters. ``None`` disables a filter or one bound of a range.

    Ranges are inclusive, and a null value fails any bound. An empty collection of risk levels
    matches no records.
    """

    age: Range | None = None
    gender: str | None = None
    cholesterol: Range | None = None
    resting_bp: Range | None = None
    disease_status: int | None = None
    risk_levels: Collection[str] | None = None

    def conditions(self) -> dict[str, Column]:
        """Return the predicate for each active filter, in dashboard order."""
        filters = {
            "age": (self.age, lambda bounds: _in_range("age", *bounds)),
            "gender": (self.gender, lambda gender: F.col("gender") == gender),
            "cholesterol": (
                self.cholesterol,
                lambda bounds: _in_range("cholesterol", *bounds),
            ),
            "resting_bp": (
                self.resting_bp,
                lambda bounds: _in_range("resting_bp", *bounds),
            ),
            "disease_status": (
                self.disease_status,
                lambda status: F.col("target") == status,
            ),
            "risk_level": (
                self.risk_levels,
                lambda levels: risk_level().isin(list(levels)),
            ),
        }
        return {
            name: build(setting)
            for name, (setting, build) in filters.items()
            if setting is not None
        }


STANDARD_COHORT = Cohort(
    age=AGE_RANGE, cholesterol=CHOLESTEROL_RANGE, resting_bp=BP_RANGE
)


def select_cohort(patients: DataFrame, cohort: Cohort = Cohort()) -> DataFrame:
    """Apply all of a cohort's filters as a single predicate that can be pushed down to the scan."""
    return patients.filter(all_of(cohort.conditions().values()))


def filter_age_range(
    patients: DataFrame, low: int | None = AGE_RANGE[0], high: int | None = AGE_RANGE[1]
) -> DataFrame:
    """Filter records to an age range."""
    return select_cohort(patients, Cohort(age=(low, high)))


def filter_gender(patients: DataFrame, gender: str | None = None) -> DataFrame:
    """Filter records by gender; ``None`` keeps all records."""
    return select_cohort(patients, Cohort(gender=gender))


def filter_cholesterol_range(
    patients: DataFrame,
    low: int | None = CHOLESTEROL_RANGE[0],
    high: int | None = CHOLESTEROL_RANGE[1],
) -> DataFrame:
    """Filter records to a cholesterol range. The default range drops unmeasured (zero) readings."""
    return select_cohort(patients, Cohort(cholesterol=(low, high)))


def filter_bp_range(
    patients: DataFrame, low: int | None = BP_RANGE[0], high: int | None = BP_RANGE[1]
) -> DataFrame:
    """The records within a range of resting blood pressure."""
    return select_cohort(patients, Cohort(resting_bp=(low, high)))


def filter_disease_status(patients: DataFrame, status: int | None = None) -> DataFrame:
    """Filter to records with disease (1) or without (0); ``None`` keeps all records."""
    return select_cohort(patients, Cohort(disease_status=status))


def filter_risk_level(patients: DataFrame, levels: Collection[str] | None) -> DataFrame:
    """Filter records to the given risk levels."""
    return select_cohort(patients, Cohort(risk_levels=levels))


def filter_funnel(patients: DataFrame, cohort: Cohort) -> DataFrame:
    """Count the records that pass each filter, individually and cumulatively."""
    conditions = cohort.conditions()
    if not conditions:
        raise ValueError("a funnel needs at least one filter")
    cumulative_conditions = accumulate(conditions.values(), Column.__and__)
    counts = patients.agg(
        F.array(*map(F.count_if, conditions.values())).alias("alone"),
        F.array(*map(F.count_if, cumulative_conditions)).alias("so_far"),
    )
    return counts.select(
        explode_rows(
            {
                "step": index + 1,
                "filter_name": name,
                "kept_alone": F.col("alone")[index],
                "kept_so_far": F.col("so_far")[index],
            }
            for index, name in enumerate(conditions)
        )
    )


def filter_by_marks(
    patients: DataFrame, marks: DataFrame, on: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the records matching the selected chart marks, for use as input to another chart.

    ``on`` lists the chart axes to join on, such as ``[age_group()]``; ``marks`` has a column for each.
    """
    key_names = patients.select(*on).columns
    selected_keys = marks.select(
        *(F.col(name).alias(f"_picked_{name}") for name in key_names)
    )
    join_condition = all_of(
        as_column(axis).eqNullSafe(F.col(f"_picked_{name}"))
        for axis, name in zip(on, key_names)
    )
    return patients.join(selected_keys, join_condition, "left_semi")


def join_cells_to_selections(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Join aggregated heatmap cells to selections, returning each row once per matching ``selection_id``.

    A null label in ``selections`` is a wildcard. Expanding wildcards to all labels allows an equi-join.
    """
    for axis, labels in HEATMAP_AXES.items():
        selections = selections.withColumn(
            axis,
            F.explode(
                F.when(F.isnull(axis), F.lit(list(labels))).otherwise(F.array(axis))
            ),
        )
    return cells.join(
        selections.select("selection_id", *HEATMAP_AXES).distinct(), list(HEATMAP_AXES)
    )


def cross_filter(
    patients: DataFrame, selections: DataFrame, by: str = "gender"
) -> DataFrame:
    """Compute the disease rate per ``by`` group for each heatmap selection.

    Records are pre-aggregated into heatmap cells so the join does not fan out individual records.
    """
    cells = aggregate_metrics(patients, [age_group(), cholesterol_category(), by])
    return disease_rate_by(
        join_cells_to_selections(cells, selections), "selection_id", by
    )


def _age_bucket(age: ColumnOrName) -> Column:
    """Bucket age by decade, clamping implausible ages to the first or last bucket."""
    return F.greatest(F.lit(0), F.least(F.floor(as_column(age) / 10), F.lit(10)))


def _bucketize_measures(states: DataFrame) -> list[Column]:
    """Age, cholesterol and blood pressure, each lowered to the first value that no state tells from it.

    Values outside the plausible span stay as they are, which bounds what has to be fetched.
    """
    filter_prefixes = {"age": "age", "cholesterol": "cholesterol", "resting_bp": "bp"}

    def collect_bucket_edges(prefix: str) -> Column:
        edges = (
            F.col(f"{prefix}_min").cast("long"),
            F.col(f"{prefix}_max").cast("long") + 1,
        )
        return F.concat(
            *(
                F.collect_set(F.when(edge.between(0, _MAX_BUCKETED_VALUE - 1), edge))
                for edge in edges
            )
        )

    bucketed_cols = []
    for measure, edges in zip(
        filter_prefixes,
        states.agg(*map(collect_bucket_edges, filter_prefixes.values())).first(),
    ):
        bucket_starts = np.zeros(_MAX_BUCKETED_VALUE, dtype=np.int32)
        bucket_starts[edges] = edges
        lookup_sql = ", ".join(map(str, np.maximum.accumulate(bucket_starts)))
        bucketed_cols.append(
            F.expr(
                f"coalesce(get(array({lookup_sql}), {measure}), {measure}) AS {measure}"
            )
        )
    return bucketed_cols


def saved_filter_kpis(patients: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the four KPIs for every saved filter state in one scan of the records.

    Records are pre-aggregated into buckets defined by the filter bounds, so the number of groups does not
    grow with the table. Each group joins only to states that cover its risk level and age bucket.
    """
    aggregates = aggregate_metrics(
        patients,
        [*_bucketize_measures(states), "gender", "target", risk_level()],
        KPI_TOTALS,
    )
    aggregates = aggregates.withColumn("age_slot", _age_bucket("age"))

    min_bucket = _age_bucket(F.coalesce("age_min", F.lit(0)))
    max_bucket = _age_bucket(F.coalesce("age_max", F.lit(100)))
    levels = F.coalesce(F.array_distinct("risk_levels"), F.lit(list(RISK_LEVELS)))
    exploded_states = (
        states.withColumnRenamed("gender", "wanted_gender")
        .withColumn("risk_level", F.explode(levels))
        .withColumn("age_slot", F.explode(F.sequence(min_bucket, max_bucket)))
    )
    matched = aggregates.join(exploded_states, ["risk_level", "age_slot"]).filter(
        _in_range("cholesterol", F.col("cholesterol_min"), F.col("cholesterol_max"))
        & _in_range("resting_bp", F.col("bp_min"), F.col("bp_max"))
        & _in_range("age", F.col("age_min"), F.col("age_max"))
        & _matches("target", F.col("disease_status"))
        & _matches("gender", F.col("wanted_gender"))
    )
    totals = states.select("state_id").join(
        aggregate_metrics(matched, ["state_id"], KPI_TOTALS), "state_id", "left"
    )
    return totals.fillna(0, KPI_TOTALS).select("state_id", *kpi_columns())
