"""Learn interpretable thresholds that separate high and low disease rates.

A small decision tree is trained on counts pre-aggregated by distinct readings instead of on raw records, so
the table is scanned once and every integer value is evaluated as a split threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import all_of
from cohortlens.functions.measures import ratio
from cohortlens.operators.cohorts import Cohort, Range
from cohortlens.operators.tallies import COUNT_METRICS, aggregate_metrics
from cohortlens.runtime import cached, create_local_df

AXES = ("age", "cholesterol", "resting_bp")

_SCHEMA = (
    "segment int, age_min int, age_max int, cholesterol_min int, cholesterol_max int, bp_min int, "
    "bp_max int, patient_count bigint, disease_count bigint, disease_fraction double"
)


@dataclass(frozen=True)
class _Segment:
    ranges: dict[str, Range]
    size: int
    cases: int

    @property
    def rate(self) -> float | None:
        return self.cases / self.size if self.size else None

    def contains(self) -> Column:
        return all_of(Cohort(**self.ranges).conditions().values())

    def split(self, split_row: Row) -> list["_Segment"]:
        low, high = self.ranges[split_row.axis]
        left = {split_row.axis: (low, split_row.value)}
        right = {split_row.axis: (split_row.value + 1, high)}
        return [
            _Segment(self.ranges | left, split_row.size_below, split_row.cases_below),
            _Segment(
                self.ranges | right,
                self.size - split_row.size_below,
                self.cases - split_row.cases_below,
            ),
        ]


def _find_best_splits(
    counts_df: DataFrame, segments: list[_Segment], min_size: float
) -> list[Row]:
    """Return the split that most reduces Gini impurity for each splittable segment, sorted by descending gain."""
    segment_id = F.coalesce(
        *(F.when(segment.contains(), index) for index, segment in enumerate(segments))
    )
    long_df = counts_df.withColumn("segment", segment_id).unpivot(
        ["segment", *COUNT_METRICS], list(AXES), "axis", "value"
    )
    axis_window = Window.partitionBy("segment", "axis")
    candidates_df = aggregate_metrics(
        long_df, ["segment", "axis", "value"]
    ).withColumns(
        {
            "size_below": F.sum("patient_count").over(axis_window.orderBy("value")),
            "cases_below": F.sum("disease_count").over(axis_window.orderBy("value")),
            "size": F.sum("patient_count").over(axis_window),
            "cases": F.sum("disease_count").over(axis_window),
        }
    )
    left_size = F.col("size_below")
    right_size = F.col("size") - F.col("size_below")
    rate_diff = ratio("cases_below", left_size) - ratio(
        F.col("cases") - F.col("cases_below"), right_size
    )
    best_splits_df = (
        candidates_df.withColumn(
            "gain", rate_diff**2 * left_size * right_size / F.col("size")
        )
        .filter((F.least(left_size, right_size) >= min_size) & (F.col("gain") > 0))
        .groupBy("segment")
        .agg(
            F.max(F.struct("gain", "axis", "value", "size_below", "cases_below")).alias(
                "cut"
            )
        )
    )
    return sorted(
        best_splits_df.select("segment", "cut.*").collect(),
        key=lambda split: (-split.gain, split.segment),
    )


def learned_risk_segments(
    patients: DataFrame, max_segments: int = 16, min_percent: float = 1
) -> DataFrame:
    """Ranges of age, cholesterol and blood pressure that tile all values, highest disease rate first.

    Ends are included, and null is unbounded. Each segment holds at least ``min_percent`` of the records
    that have a measured cholesterol and a blood pressure.
    """
    complete_df = patients.filter(F.col("cholesterol") > 0).dropna(subset=list(AXES))
    with cached(aggregate_metrics(complete_df, AXES)) as counts_df:
        root = _Segment(
            dict.fromkeys(AXES, (None, None)), *aggregate_metrics(counts_df, []).first()
        )
        segments = [root]
        while remaining_splits := max_segments - len(segments):
            best_splits = _find_best_splits(
                counts_df, segments, root.size * min_percent / 100
            )
            splits = {split.segment: split for split in best_splits[:remaining_splits]}
            if not splits:
                break
            leaf_groups = (
                s.split(splits[index]) if index in splits else [s]
                for index, s in enumerate(segments)
            )
            segments = [segment for leaves in leaf_groups for segment in leaves]

    segments.sort(key=lambda segment: -(segment.rate or 0))
    rows = [
        (
            segment_id,
            *(bound for axis in AXES for bound in s.ranges[axis]),
            s.size,
            s.cases,
            s.rate,
        )
        for segment_id, s in enumerate(segments, start=1)
    ]
    return create_local_df(patients.sparkSession, rows, _SCHEMA)
