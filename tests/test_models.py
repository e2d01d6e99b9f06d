"""Test the held-out accuracy and invariants of the trained models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import functions as F

from cohortlens.models import clusters, cutoffs, risk, selection
from cohortlens.models.evaluation import calibration, score_report
from cohortlens.plans import modelling
from cohortlens.runtime import create_local_df
from cohortlens.sources.tables import read_patients, read_table
from tests.comparison import area_under_roc, run_sql
from tests.rows import column, make_patients_df, make_staged_df


@pytest.fixture
def records(spark, sample_tables):
    return read_patients(spark, sample_tables)


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [("a", 0.1, 0), ("a", 0.5, 0), ("a", 0.5, 1), ("a", 1.0, 1), ("b", 0.3, 1)]
    report_df = score_report(
        create_local_df(spark, rows, "g string, probability double, y int"),
        F.col("y") == 1,
        ["g"],
    )
    assert column(report_df, "auc", "g") == [0.875, None]


@pytest.mark.parametrize(
    ("lowest", "spread"), [(0, 1), (0, 1e-7), (0.5, 1e-9), (1 - 1e-7, 1e-7)]
)
def test_auc_is_exact_for_closely_spaced_scores(spark, lowest, spread):
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 200, 2000, endpoint=True) / 200
    pdf = pd.DataFrame(
        {
            "probability": lowest + spread * scores,
            "y": (rng.random(2000) < scores).astype(int),
        }
    )
    (auc,) = column(
        score_report(spark.createDataFrame(pdf), F.col("y") == 1, []), "auc"
    )
    assert auc == pytest.approx(area_under_roc(pdf.y, pdf.probability), abs=1e-12)


def test_risk_scores_are_accurate_on_held_out_subjects(spark, records, tmp_path):
    scores = modelling.score_patients(records, str(tmp_path)).toPandas()
    assert len(scores) == records.count() and scores.probability.between(0, 1).all()
    assert scores.groupby("subject_id").fold.nunique().max() == 1
    assert scores.fold.value_counts(normalize=True).reindex(range(5)).min() > 0.05
    assert area_under_roc(scores.target, scores.probability) > 0.8
    assert scores.probability.mean() == pytest.approx(scores.target.mean(), abs=0.01)
    report_df = spark.read.csv(f"{tmp_path}/folds", header=True, inferSchema=True)
    expected_aucs = [
        area_under_roc(fold.target, fold.probability)
        for _, fold in scores.groupby("fold")
    ]
    assert column(report_df, "auc", "fold") == pytest.approx(expected_aucs, abs=1e-12)


def test_risk_scores_are_calibrated(records):
    bands = calibration(
        risk.disease_risk_scores(records), F.col("target") == 1
    ).toPandas()
    assert list(bands.band_start) == [band / 10 for band in range(10)]
    assert bands.record_count.sum() == records.count()
    assert (bands.mean_probability - bands.disease_fraction).abs().max() < 0.05


def test_cross_validation_does_not_leak_held_out_labels(spark, small_tables):
    records = read_patients(spark, small_tables).withColumn(
        "fold", F.pmod(F.hash("subject_id"), 5)
    )
    relabelled_df = records.withColumn(
        "target", F.expr("if(fold = 2, int(age < 45), target)")
    )
    before, after = (
        risk.cross_val_predict(df, F.col("target"))
        .select("fold", "probability")
        .toPandas()
        for df in (records, relabelled_df)
    )
    max_diff_by_fold = (
        (before.probability - after.probability).abs().groupby(before.fold).max()
    )
    assert max_diff_by_fold[2] < 1e-9 and max_diff_by_fold.drop(2).min() > 0.1


def test_onset_forecast_uses_first_visits_and_is_calibrated(records, sample_tables):
    forecast = (
        risk.disease_onset_forecast(records)
        .toPandas()
        .set_index("subject_id")
        .sort_index()
    )
    outcomes_sql = """
        SELECT subject_id, CASE WHEN bool_or(target = 1 AND days <= 730) THEN 1 WHEN max(days) >= 730 THEN 0 END
        FROM (
            SELECT *, observed_on - first(observed_on) OVER history AS days
            FROM patients WHERE subject_id IS NOT NULL AND observed_on IS NOT NULL
            WINDOW history AS (PARTITION BY subject_id ORDER BY observed_on, patient_id)
            QUALIFY first(target) OVER history = 0)
        GROUP BY 1 ORDER BY 1"""
    expected = run_sql(outcomes_sql, sample_tables).to_pandas()
    np.testing.assert_array_equal(forecast.outcome.reset_index(), expected)
    labelled = forecast.dropna(subset="outcome")
    assert forecast.probability.between(0, 1).all()
    assert area_under_roc(labelled.outcome, labelled.probability) > 0.65
    assert labelled.probability.mean() == pytest.approx(
        labelled.outcome.mean(), abs=0.02
    )

    is_follow_up = F.expr(
        "row_number() OVER (PARTITION BY subject_id ORDER BY observed_on NULLS LAST, patient_id) > 1"
    )
    perturbed_df = records.withColumn(
        "age", F.when(is_follow_up, 99).otherwise(F.col("age"))
    )
    perturbed_forecast = (
        risk.disease_onset_forecast(perturbed_df)
        .toPandas()
        .set_index("subject_id")
        .sort_index()
    )
    assert np.allclose(perturbed_forecast.probability, forecast.probability)


def test_scoring_rejects_model_with_mismatched_features(records):
    with pytest.raises(ValueError):
        risk.score_records(records, {"intercept": 0.0})


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_clustering_converges_to_compact_clusters(spark, request, tmp_path, tables):
    records = read_patients(spark, request.getfixturevalue(tables))
    labels = (
        modelling.cluster_patients(records, str(tmp_path))
        .toPandas()
        .set_index("patient_id")
        .cluster
    )
    features = (
        records.toPandas()
        .set_index("patient_id")[list(clusters.CLUSTERED_READINGS)]
        .astype(float)
    )
    features = features[features.cholesterol > 0].dropna()
    assert sorted(labels.index) == sorted(features.index)

    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(labels).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    squared_errors = squared_distances[np.arange(len(points)), labels[points.index]]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_errors <= squared_distances.min(axis=1)) >= 0.98
    assert squared_errors.sum() <= 0.65 * points.size
    profiles_df = spark.read.csv(f"{tmp_path}/profiles", header=True, inferSchema=True)
    assert column(profiles_df, "patient_count", "cluster") == list(
        labels.value_counts().sort_index()
    )
    assert column(profiles_df, "avg_bmi", "cluster") == pytest.approx(
        list(features.bmi.groupby(labels).mean())
    )


@pytest.mark.parametrize("rare_ages", [[], [20, 30], [20, 30, 31, 10**6]])
def test_rare_points_fill_empty_clusters_when_duplicates_dominate(spark, rare_ages):
    records = make_patients_df(spark, *[{}] * 500, *({"age": age} for age in rare_ages))
    assignments_df = (
        clusters.cluster_records(records).select("age", "cluster").distinct()
    )
    assert column(assignments_df, "cluster", "cluster") == [*range(len(rare_ages) + 1)]


def test_kmeans_is_initialized_and_fitted_on_all_records(spark, monkeypatch):
    fit, row_counts = clusters.KMeans.fit, []
    monkeypatch.setattr(
        clusters.KMeans,
        "fit",
        lambda self, df: row_counts.append(df.count()) or fit(self, df),
    )
    feature_exprs = (
        f"1 + pmod(hash(id, '{name}'), 200) AS {name}"
        for name in clusters.CLUSTERED_READINGS
    )
    clusters.cluster_records(spark.range(120_000).selectExpr(*feature_exprs))
    assert row_counts == [120_000]


@pytest.mark.parametrize("partitions", [1, 8])
def test_oversized_partition_is_split_before_kmeans_fit(spark, monkeypatch, partitions):
    fit, partition_sizes = clusters.KMeans.fit, []

    def spy_fit(self, df):
        partition_sizes.extend(
            column(df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return fit(self, df)

    monkeypatch.setattr(clusters.KMeans, "fit", spy_fit)
    feature_exprs = (
        f"1 + pmod(hash(id, '{name}'), 200) AS {name}"
        for name in clusters.CLUSTERED_READINGS
    )
    skewed_df = spark.range(0, 260_000 * partitions, numPartitions=partitions).where(
        "id < 260000"
    )
    assert (
        clusters.cluster_records(skewed_df.selectExpr(*feature_exprs)).count()
        == 260_000
    )
    assert partition_sizes == [130_000, 130_000]


def test_duplicate_points_are_partitioned_evenly_and_share_one_cluster(
    spark, monkeypatch
):
    fit, partitions = clusters.KMeans.fit, []

    def spy_fit(self, df):
        partitions.extend(
            [tuple(row.features) for row in partition]
            for partition in df.rdd.glom().collect()
        )
        return fit(self, df)

    monkeypatch.setattr(clusters.KMeans, "fit", spy_fit)
    records = make_patients_df(
        spark, *[{}] * 496, *({"age": age} for age in (90, 31, 30, 20))
    ).coalesce(1)
    assignments_df = (
        clusters.cluster_records(records, points_per_task=100)
        .select("age", "cluster")
        .distinct()
    )
    assert column(assignments_df, "cluster", "cluster") == [0, 1, 2, 3, 4]
    assert [len(partition) for partition in partitions] == [100] * 5
    assert all(partition == sorted(partition) for partition in partitions)


def test_learned_segments_partition_feature_space_and_reduce_impurity(records):
    segments = cutoffs.learned_risk_segments(records).toPandas()
    training = records.where("cholesterol > 0 AND resting_bp IS NOT NULL").toPandas()
    random_points = pd.DataFrame(
        np.random.default_rng(0).integers(-50, 400, (20_000, 3)), columns=cutoffs.AXES
    )

    def segment_mask(points):
        values = points[list(cutoffs.AXES)].to_numpy()[:, None]
        lower = segments.filter(like="_min").to_numpy(float)
        upper = segments.filter(like="_max").to_numpy(float)
        return ~((values < lower) | (values > upper)).any(axis=2)

    assert (segment_mask(pd.concat([training, random_points])).sum(axis=1) == 1).all()
    assert list(segment_mask(training).sum(axis=0)) == list(segments.patient_count)
    assert list(segment_mask(training[training.target == 1]).sum(axis=0)) == list(
        segments.disease_count
    )
    assert (
        list(segments.segment) == [*range(1, 17)]
        and segments.disease_fraction.is_monotonic_decreasing
    )
    assert segments.patient_count.min() >= len(training) / 100
    impurity = segments.disease_count @ (1 - segments.disease_fraction)
    assert impurity <= 0.92 * training.target.sum() * (1 - training.target.mean())


def test_learned_segments_recover_known_cutoff(spark):
    records = make_patients_df(
        spark,
        *(
            {"cholesterol": value, "target": int(value > 263)}
            for value in range(150, 350)
        ),
    )
    segments_df = cutoffs.learned_risk_segments(records).select(
        "cholesterol_min", "cholesterol_max", "disease_fraction"
    )
    assert segments_df.collect() == [(264, None, 1.0), (None, 263, 0.0)]


def test_best_model_is_saved_and_reusable_for_scoring(
    spark, records, small_tables, tmp_path
):
    ranking = (
        modelling.risk_model_selection(records, str(tmp_path))
        .toPandas()
        .groupby("kind")
    )
    models = ranking.get_group("model")
    factors = ranking.get_group("factor")
    assert models.auc.is_monotonic_decreasing and models.auc.iloc[0] > 0.8
    assert factors.auc_loss.is_monotonic_decreasing and factors.auc_loss.iloc[0] > 0
    test_df = read_patients(spark, small_tables)
    scores = selection.score_with_selected_model(
        test_df, PipelineModel.load(f"{tmp_path}/model")
    ).toPandas()
    assert area_under_roc(scores.target, scores.probability) > 0.8

    def score_batch(staged_df, name):
        return modelling.batch_risk_scoring(
            staged_df, f"{tmp_path}/model", f"{tmp_path}/{name}"
        ).toPandas()

    batch_scores = score_batch(
        read_table(spark, small_tables, "staged_records"), "arrivals"
    ).dropna()
    assert (
        area_under_roc(batch_scores.target, batch_scores.probability) > 0.78
        and batch_scores.model.nunique() == 1
    )
    overrides = [
        {},
        {"target": "3", "age": " 54.5"},
        {"target": "?", "thal": "x", "oldpeak": "100"},
        {"gender": "2"},
    ]
    edge_cases = score_batch(make_staged_df(spark, *overrides), "by hand").sort_values(
        "record_no"
    )
    assert list(edge_cases.unknown_count) == [0, 0, 2, 1] and list(
        edge_cases.target.fillna(-1)
    ) == [0, 1, -1, 0]
    assert (
        list(edge_cases.probability.isna()) == [False, False, False, True]
        and edge_cases.probability[:2].nunique() == 1
    )


def test_batch_scoring_fails_without_a_saved_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        modelling.batch_risk_scoring(
            make_staged_df(spark, {}), str(tmp_path), f"{tmp_path}/scores"
        )


def test_max_training_rows_limits_training_set_size(records, monkeypatch):
    fit, row_counts = selection._fit, []
    monkeypatch.setattr(
        selection,
        "_fit",
        lambda candidate, df: row_counts.append(df.count()) or fit(candidate, df),
    )
    ranking_df = selection.select_risk_model(
        records, {"line": LogisticRegression()}, max_training_rows=1000
    ).ranking
    assert (
        row_counts == [pytest.approx(1000, rel=0.1)] and ranking_df.first().auc > 0.78
    )


def test_selection_ranks_best_model_and_most_important_feature_first(
    spark, small_tables
):
    nonlinear_df = read_patients(spark, small_tables).withColumn(
        "target", F.col("age").between(48, 60).cast("int")
    )
    candidates = {
        "line": LogisticRegression(),
        "tree": DecisionTreeClassifier(maxDepth=3),
    }
    top_ranked_df = selection.select_risk_model(nonlinear_df, candidates).ranking.where(
        "rank = 1"
    )
    assert dict(top_ranked_df.select("kind", "name").collect()) == {
        "model": "tree",
        "factor": "age",
    }
