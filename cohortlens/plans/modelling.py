"""Train models and publish them with their evaluation reports."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import storage
from cohortlens.functions.measures import has_disease
from cohortlens.models.clusters import cluster_profiles, cluster_records
from cohortlens.models.evaluation import score_report
from cohortlens.models.features import CLINICAL_FACTORS
from cohortlens.models.risk import disease_risk_scores
from cohortlens.models.selection import score_with_selected_model, select_risk_model
from cohortlens.operators.cleaning import (
    binarize_target,
    cast_context_columns,
    conform_types,
    decode_gender,
)
from cohortlens.schema import FIELDS
from cohortlens.sources.csv_files import write_csv

log = logging.getLogger(__name__)


def score_patients(patients: DataFrame, output_dir: str) -> DataFrame:
    """Write each record's out-of-fold risk score to ``scores``, and per-fold evaluation metrics to ``folds``."""
    disease_risk_scores(patients).write.mode("overwrite").parquet(
        f"{output_dir}/scores"
    )
    scores = patients.sparkSession.read.parquet(f"{output_dir}/scores")
    write_csv(score_report(scores, has_disease(), ["fold"]), f"{output_dir}/folds")
    log.info("the area under the ROC curve of each fold is in %s/folds", output_dir)
    return scores


def cluster_patients(patients: DataFrame, output_dir: str) -> DataFrame:
    """Return each record's cluster, and write the clusters' sizes, means and rates to ``profiles``."""
    clustered = cluster_records(patients)
    write_csv(cluster_profiles(clustered), f"{output_dir}/profiles")
    return clustered.select("patient_id", "cluster")


def risk_model_selection(patients: DataFrame, output_dir: str) -> DataFrame:
    """Save the best candidate disease model to ``model``, and return the ranking of models and factors."""
    selection = select_risk_model(patients)
    selection.model.write().overwrite().save(f"{output_dir}/model")
    return selection.ranking


def batch_risk_scoring(
    records: DataFrame, model_dir: str, scores_dir: str
) -> DataFrame:
    """Score staged text records with the model saved by :func:`risk_model_selection`, and write a new scores table.

    Incomplete and unlabelled records are also scored: ``unknown_count`` is the number of missing or unparseable
    features, and ``probability`` is null only if age or gender is missing. ``target`` is kept for evaluation and
    never used in scoring. ``model`` holds the model UID, and columns other than the 14 fields are passed through.
    """
    spark = records.sparkSession
    if not storage.exists(spark, f"{model_dir}/metadata"):
        raise FileNotFoundError(f"{model_dir} holds no saved model")
    model = PipelineModel.load(model_dir)
    typed_records = cast_context_columns(
        binarize_target(decode_gender(conform_types(records)))
    )
    scores = score_with_selected_model(typed_records, model).select(
        *records.drop(*FIELDS).columns,
        F.expr(
            " + ".join(f"int({factor} IS NULL)" for factor in CLINICAL_FACTORS)
        ).alias("unknown_count"),
        "target",
        F.when(F.isnotnull("age") & F.isnotnull("gender"), F.col("probability")).alias(
            "probability"
        ),
        F.lit(model.stages[-1].uid).alias("model"),
    )
    scores.write.parquet(scores_dir)
    return spark.read.schema(scores.schema).parquet(scores_dir)
