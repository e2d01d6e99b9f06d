"""Validate sketch-based estimates and samples against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.risk import risk_level
from cohortlens.operators import charts, distributions
from cohortlens.operators.visits import filter_valid_visits
from cohortlens.sources.tables import read_patients
from tests.rows import collect_row_counts


def test_approx_quantiles_are_observed_values_within_half_a_percentile(
    spark, any_tables
):
    records = read_patients(spark, any_tables)
    estimates = distributions.approx_measure_quantiles(
        records.repartition(4)
    ).toPandas()
    values = (
        records.toPandas()
        .melt("gender", list(distributions.MEASURES), "measure")
        .dropna()
    )
    values = values[(values.measure != "cholesterol") | (values.value > 0)].groupby(
        ["measure", "gender"]
    )
    assert len(estimates) == values.ngroups * len(distributions.PERCENTS)
    for group_key, rows in estimates.sort_values("percent").groupby(
        ["measure", "gender"]
    ):
        group_values = values.get_group(group_key).value.to_numpy(float)
        assert rows.estimate.is_monotonic_increasing
        for row in rows.itertuples():
            assert row.value_count == len(group_values) and row.estimate in group_values
            assert 100 * np.mean(group_values < row.estimate) <= row.percent + 0.5
            assert 100 * np.mean(group_values <= row.estimate) >= row.percent - 0.5


def test_approx_distinct_subjects_is_within_five_percent(spark, any_tables):
    records = read_patients(spark, any_tables)
    visits_df = filter_valid_visits(records).select(
        F.year("observed_on").alias("year"), risk_level(), "subject_id"
    )
    cube_df = visits_df.cube("year", "risk_level").agg(
        F.count("*"), F.count_distinct("subject_id")
    )
    exact_counts = {(year, level): counts for year, level, *counts in cube_df.collect()}
    estimates = distributions.approx_distinct_subjects(records).collect()
    assert len(estimates) == len(exact_counts)
    for year, level, visit_count, estimate in estimates:
        assert visit_count == exact_counts[year, level][0]
        assert estimate == pytest.approx(exact_counts[year, level][1], rel=0.05, abs=2)


def test_scatter_sample_has_expected_size_and_is_deterministic_and_representative(
    spark, any_tables
):
    records = read_patients(spark, any_tables)
    sample_df = charts.scatter_sample(records)
    population_df = charts.bp_heart_rate_scatter(records).dropna()
    assert collect_row_counts(sample_df) == collect_row_counts(
        charts.scatter_sample(records.repartition(7, "age"))
    )
    assert collect_row_counts(sample_df.drop("weight")) <= collect_row_counts(
        population_df
    )

    samples_by_outcome = sample_df.toPandas().groupby("has_disease")
    for outcome, stratum in population_df.toPandas().groupby("has_disease"):
        stratum_sample = samples_by_outcome.get_group(outcome)
        assert len(stratum_sample) == min(1000, len(stratum))
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum))
        for name in ("age", "resting_bp", "max_heart_rate", "patient_id"):
            assert (
                abs(stratum_sample[name].mean() - stratum[name].mean())
                <= 0.15 * stratum[name].std()
            )
