"""Models fitted to the patients table. Tests compare them with brute-force results and check held-out accuracy."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.measures import has_disease
from cohortlens.models import cutoffs, effects, evaluation, risk, treatment
from cohortlens.plans import modelling
from cohortlens.queries.outputs import resolve_output_dir
from cohortlens.sources.tables import read_patients, read_table


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each risk factor's odds ratio for disease, adjusted for the other factors."""
    return effects.adjusted_odds_ratios(read_patients(spark, data_dir))


def onset_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hazard ratios for disease onset from baseline (first-visit) risk factors."""
    return effects.onset_hazard_ratios(read_patients(spark, data_dir))


def treatment_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of smoking cessation within a year, relative to comparable continuing smokers."""
    return treatment.smoking_cessation_effects(read_patients(spark, data_dir))


def treatment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of each recorded treatment, relative to comparable untreated controls."""
    return treatment.treatment_effectiveness(
        read_patients(spark, data_dir), read_table(spark, data_dir, "treatments")
    )


def patient_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group records into five clusters by age and clinical measurements."""
    return modelling.cluster_patients(
        read_patients(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def learned_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 learned ranges of age, cholesterol and blood pressure, from high to low disease rates."""
    return cutoffs.learned_risk_segments(read_patients(spark, data_dir))


def disease_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each record's disease probability using a model trained with that subject held out."""
    return modelling.score_patients(
        read_patients(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess risk score calibration by comparing predicted and observed disease rates in ten bins."""
    return evaluation.calibration(
        risk.disease_risk_scores(read_patients(spark, data_dir)), has_disease()
    )


def disease_onset_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a diagnosis within two years of a disease-free baseline visit."""
    return risk.disease_onset_forecast(read_patients(spark, data_dir))


def risk_model_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank candidate disease models on held-out subjects and report the best model's feature importances."""
    return modelling.risk_model_selection(
        read_patients(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def batch_risk_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and save the best model, then use it to predict each staged record's disease probability."""
    output_dir = resolve_output_dir(spark, output_dir)
    modelling.risk_model_selection(read_patients(spark, data_dir), output_dir)
    staged_df = read_table(spark, data_dir, "staged_records").drop("file_name")
    return modelling.batch_risk_scoring(
        staged_df, f"{output_dir}/model", f"{output_dir}/scores"
    ).drop("model")
